-- Fragments that the SQL definitions share. `$name(argument)` stands for the fragment of that
-- name, with the argument in place of every `@`.

-- $local
timezone('Europe/Prague', timezone('UTC', @))

-- $day
CAST($local(@) AS DATE)

-- $month
last_day($local(@))

-- $midnight
timezone('UTC', timezone('Europe/Prague', CAST(@ AS TIMESTAMP)))

-- $utc
make_timestamp(epoch_us(@))

-- $in_window
(@ BETWEEN $midnight('2022-01-01') AND $midnight('2023-04-05') + INTERVAL 12 HOUR)

-- $full_hour
(date_trunc('hour', @) = @)

-- $missing
coalesce(trim(@, ' ') IN ('', 'NA', 'N/A', '#N/A', 'NaN', 'nan', 'null', 'NULL'), true)

-- $read_number
if(regexp_full_match(@, ' *[+-]?[0-9]{1,12}(,[0-9]+)? *'),
   try_cast(replace(trim(@, ' '), ',', '.') AS DOUBLE), NULL)

-- $read_price
if(regexp_full_match(@, ' *[+-]?[0-9]{1,12}([.][0-9]+)? *'), try_cast(trim(@, ' ') AS DOUBLE), NULL)

-- $read_day
if(regexp_full_match(@, ' *[0-9]{1,2}[.][0-9]{1,2}[.]20[0-9]{2} *'),
   CAST(try_strptime(trim(@, ' '), '%d.%m.%Y') AS DATE), NULL)

-- $read_time
if(regexp_full_match(@, ' *20[0-9]{2}-[0-9]{2}-[0-9]{2}[ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]'
                        || '(Z|[+-]((0[0-9]|1[0-7]):[0-5][0-9]|18:00))? *'),
   try_cast(trim(@, ' ')[1:19] AS TIMESTAMP)
   - to_minutes(if(trim(@, ' ')[20] = '-', -1, 1) * coalesce(
       try_cast(trim(@, ' ')[21:22] AS INT) * 60 + try_cast(trim(@, ' ')[24:25] AS INT), 0)),
   NULL)

-- $cell
if(list_contains(layout, '@'), nullif(fields[list_position(header, '@')], ''), NULL)

-- $price
if(sign(@) = sign(system_imbalance), imbalance, counter_imbalance)

-- $largest
max(value) FILTER (role = '@') AS @

-- $zone_columns
$largest(system_imbalance), $largest(counter_imbalance), $largest(imbalance)

-- $volume_columns
$largest(kladna_odchylka_mnozstvi), $largest(metering_b2b), $largest(metering_b2c),
$largest(vspot_b2b), $largest(vspot_prod), $largest(vspot_b2c), $largest(metering_prod),
$largest(zaporna_odchylka_mnozstvi)

-- $result_columns
vspot_b2b - metering_b2b AS deviation_b2b,
vspot_b2c - metering_b2c AS deviation_b2c,
vspot_prod - metering_prod AS deviation_prod,
kladna_odchylka_mnozstvi * $price(kladna_odchylka_mnozstvi)
    + zaporna_odchylka_mnozstvi * $price(zaporna_odchylka_mnozstvi) AS pnl_balancing_portfolio,
deviation_b2b * $price(deviation_b2b) AS pnl_balancing_b2b,
deviation_b2c * $price(deviation_b2c) AS pnl_balancing_b2c,
deviation_prod * $price(deviation_prod) AS pnl_balancing_prod,
kladna_odchylka_mnozstvi + zaporna_odchylka_mnozstvi AS odchylka_mnozstvi

-- $pnl_sums
coalesce(sum(pnl_balancing_b2b), 0) AS pnl_balancing_b2b,
coalesce(sum(pnl_balancing_b2c), 0) AS pnl_balancing_b2c,
coalesce(sum(pnl_balancing_prod), 0) AS pnl_balancing_prod,
coalesce(sum(pnl_balancing_portfolio), 0) AS pnl_balancing_portfolio

-- $settle
WITH volumes AS (
    SELECT portfolio_id, balance_zone, delivery_start, $volume_columns()
    FROM @
    WHERE domain = 'portfolio' AND $in_window(delivery_start)
    GROUP BY ALL
),
zones AS (SELECT balance_zone, delivery_start, $zone_columns() FROM @ GROUP BY ALL),
filled AS (
    SELECT portfolio_id, balance_zone, delivery_start,
           coalesce(COLUMNS(* EXCLUDE (portfolio_id, balance_zone, delivery_start)), 0)
    FROM volumes
    JOIN zones USING (balance_zone, delivery_start)
    WHERE system_imbalance IS NOT NULL AND coalesce(imbalance, counter_imbalance) IS NOT NULL
)
SELECT *, $result_columns()
FROM (SELECT * REPLACE (0 - zaporna_odchylka_mnozstvi AS zaporna_odchylka_mnozstvi) FROM filled)

-- $monthly
WITH hours AS (SELECT *, date_trunc('month', $local(delivery_start)) AS month_start FROM @),
calendar AS (
    SELECT portfolio_id, balance_zone,
           unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH)) AS month_start
    FROM hours
    GROUP BY portfolio_id, balance_zone
)
SELECT portfolio_id, balance_zone, last_day(month_start) AS month_end, $pnl_sums()
FROM calendar
LEFT JOIN hours USING (portfolio_id, balance_zone, month_start)
GROUP BY ALL
