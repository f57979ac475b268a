SELECT *, forecast - actual AS miss,
       row_number() OVER (series ORDER BY delivery_start) AS place, count(*) OVER series AS size
FROM segment_volumes
WHERE forecast IS NOT NULL AND actual IS NOT NULL
WINDOW series AS (PARTITION BY portfolio_id, balance_zone, segment)
