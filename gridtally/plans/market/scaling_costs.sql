-- The cost of every candidate percentage; several may share the lowest.
WITH scaled AS (
    SELECT *, unnest(range(90, 111)) AS candidate
    FROM segment_volumes
    JOIN settle_hourly USING (portfolio_id, balance_zone, delivery_start)
    JOIN auction_prices USING (balance_zone, delivery_start)
    WHERE forecast IS NOT NULL AND actual IS NOT NULL
)
SELECT portfolio_id, balance_zone, segment, candidate, count(*) AS hours,
       sum(quantity * (auction_price - $price(quantity))) AS cost
FROM (SELECT *, forecast * candidate / 100 - actual AS quantity FROM scaled)
GROUP BY ALL
