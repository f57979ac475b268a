SELECT portfolio_id, balance_zone, delivery_start, zaporna_odchylka_mnozstvi,
       0 - zaporna_odchylka_mnozstvi AS signed
FROM pivot_portfolio
