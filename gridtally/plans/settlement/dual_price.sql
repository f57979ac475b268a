SELECT portfolio_id, balance_zone, delivery_start,
       $price(deviation_b2b) AS price_b2b,
       $price(deviation_b2c) AS price_b2c,
       $price(deviation_prod) AS price_prod,
       $price(kladna_odchylka_mnozstvi) AS price_long_leg,
       $price(zaporna_odchylka_mnozstvi) AS price_short_leg
FROM settle_hourly
