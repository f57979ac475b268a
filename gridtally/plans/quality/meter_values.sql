SELECT portfolio_id, balance_zone, segment, delivery_start, actual AS value
FROM segment_volumes
WHERE actual IS NOT NULL
