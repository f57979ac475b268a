SELECT * FROM scan_series_csv WHERE domain = 'portfolio'
