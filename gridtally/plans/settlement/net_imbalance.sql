SELECT portfolio_id, balance_zone, delivery_start, odchylka_mnozstvi FROM settle_hourly
