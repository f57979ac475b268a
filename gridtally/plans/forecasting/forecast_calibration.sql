WITH fitted AS (
    SELECT portfolio_id, balance_zone, segment, count(*) AS train_hours,
           regr_intercept(actual, forecast) AS intercept, regr_slope(actual, forecast) AS slope
    FROM forecast_pairs
    WHERE place <= 4 * size // 5
    GROUP BY ALL
    HAVING count(*) >= 48 AND count(DISTINCT forecast) >= 2
)
SELECT portfolio_id, balance_zone, segment, train_hours, count(*) AS test_hours, intercept, slope,
       avg(abs(miss)) AS mae_before, avg(abs(intercept + slope * forecast - actual)) AS mae_after
FROM forecast_pairs
JOIN fitted USING (portfolio_id, balance_zone, segment)
WHERE place > train_hours
GROUP BY ALL
