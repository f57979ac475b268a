WITH prices AS (
    SELECT balance_zone, left(name, -3) AS price_name, right(name, 2) AS revision, delivery_start,
           max(value) AS price
    FROM all_readings
    JOIN market_prices_head USING (id)
    WHERE domain = 'prices' AND commodity = 'EE' AND balance_zone IS NOT NULL
      AND regexp_full_match(name, '(counter_)?imbalance_V[012]')
    GROUP BY ALL
)
SELECT balance_zone, price_name, $month(delivery_start) AS month_end,
       earlier.revision || '_' || later.revision AS step,
       count(*) AS hours,
       count(*) FILTER (later.price <> earlier.price) AS changed_hours,
       avg(later.price - earlier.price) AS mean_change,
       avg(abs(later.price - earlier.price)) AS mean_abs_change,
       max(abs(later.price - earlier.price)) AS max_abs_change
FROM prices AS earlier
JOIN prices AS later USING (balance_zone, price_name, delivery_start)
WHERE earlier.revision < later.revision
GROUP BY ALL
