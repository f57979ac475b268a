SELECT portfolio_id, balance_zone, delivery_start,
       metering_b2b, vspot_b2b, metering_b2c, vspot_b2c, metering_prod, vspot_prod,
       kladna_odchylka_mnozstvi, zaporna_odchylka_mnozstvi
FROM pivot_portfolio
