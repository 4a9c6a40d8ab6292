WITH movements AS (SELECT DISTINCT * FROM stock_movements),
days AS (
    SELECT product_id, unnest(generate_series(date_trunc('month', min(moved_on))::TIMESTAMP,
        (SELECT last_day(max(moved_on)) FROM movements)::TIMESTAMP, INTERVAL 1 DAY))::DATE
        AS moved_on
    FROM movements
    GROUP BY product_id
),
levels AS (
    SELECT product_id, moved_on,
        sum(greatest(quantity, 0)) AS came, -sum(least(quantity, 0)) AS went,
        sum(came - went) OVER (PARTITION BY product_id ORDER BY moved_on) AS stock
    FROM days LEFT JOIN movements USING (product_id, moved_on)
    GROUP BY product_id, moved_on
)
SELECT product_id, date_trunc('month', moved_on)::DATE AS month_start,
    arg_min(stock - came + went, moved_on)::BIGINT AS opening_units,
    sum(came)::BIGINT AS units_in, sum(went)::BIGINT AS units_out,
    arg_max(stock, moved_on)::BIGINT AS closing_units, avg(stock) AS mean_units,
    CASE WHEN mean_units > 0 THEN units_out / mean_units END AS turnover
FROM levels
GROUP BY product_id, month_start
