SELECT portfolio_id, balance_zone, unnest(['b2b', 'b2c', 'prod']) AS segment, delivery_start,
       unnest([vspot_b2b, vspot_b2c, vspot_prod]) AS forecast,
       unnest([metering_b2b, metering_b2c, metering_prod]) AS actual
FROM pivot_portfolio
