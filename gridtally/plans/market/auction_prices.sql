SELECT spot.balance_zone, spot.delivery_start, spot.value * rate.value AS auction_price
FROM (SELECT * FROM named_prices WHERE commodity = 'EE' AND name = 'spot_auction') AS spot
ASOF JOIN (SELECT * FROM named_prices WHERE commodity = 'FX' AND name = 'eur_czk') AS rate
    ON spot.balance_zone = rate.balance_zone AND spot.delivery_start >= rate.delivery_start
