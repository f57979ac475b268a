WITH slotted AS (
    SELECT *, (portfolio_id, balance_zone, segment, hour($local(delivery_start)),
               isodow($local(delivery_start)) >= 6) AS slot
    FROM meter_values
),
centred AS (
    SELECT *, median(value) OVER (PARTITION BY slot) AS typical
    FROM slotted
    QUALIFY count(*) OVER (PARTITION BY slot) >= 8
),
scaled AS (
    SELECT * EXCLUDE (slot), median(abs(value - typical)) OVER (PARTITION BY slot) AS spread
    FROM centred
)
SELECT *, (value - typical) / (1.4826 * spread) AS score
FROM scaled
WHERE spread > 0 AND round(abs(score), 6) > 5
