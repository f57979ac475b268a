SELECT * REPLACE (0 - zaporna_odchylka_mnozstvi AS zaporna_odchylka_mnozstvi)
FROM fill_missing_zero
