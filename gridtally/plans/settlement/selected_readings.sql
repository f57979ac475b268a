SELECT * FROM all_readings JOIN select_series USING (domain, id)
