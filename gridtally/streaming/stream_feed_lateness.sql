WITH windowed AS (
    SELECT portfolio_id,
           time_bucket(INTERVAL 6 HOUR, loaded_at) - to_hours(unnest([0, 6, 12, 18])) AS window_start,
           if(value IS NULL, NULL, (epoch_us(loaded_at) - epoch_us(delivery_start)) / 3.6e9)
               AS lag_hours
    FROM observation_cells
    JOIN (SELECT DISTINCT id, portfolio_id FROM portfolio_data_head) USING (id)
    WHERE domain = 'portfolio'
)
SELECT portfolio_id, window_start, count(*) AS n_rows, count(*) - count(lag_hours) AS bad_rows,
       count(*) FILTER (lag_hours > 48) AS late_rows, max(lag_hours) AS max_lag_hours
FROM windowed
GROUP BY ALL
