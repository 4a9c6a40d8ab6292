WITH report AS (SELECT max(order_date) AS today FROM dated_orders),
movements AS (SELECT DISTINCT * FROM stock_movements WHERE moved_on <= (FROM report)),
days AS (
    SELECT product_id, unnest(generate_series(
        min(moved_on)::TIMESTAMP, (FROM report)::TIMESTAMP, INTERVAL 1 DAY))::DATE AS moved_on
    FROM movements
    GROUP BY product_id
),
levels AS (
    SELECT product_id, moved_on,
        sum(sum(quantity)) OVER (PARTITION BY product_id ORDER BY moved_on) AS stock
    FROM days LEFT JOIN movements USING (product_id, moved_on)
    GROUP BY product_id, moved_on
),
stocked AS (
    SELECT product_id, arg_max(stock, moved_on) AS last_stock, count_if(stock <= 0) AS days_out
    FROM levels
    GROUP BY product_id
),
sold AS (
    SELECT product_id, sum(quantity) AS units
    FROM sales
    WHERE quantity > 0 AND product_id IS NOT NULL AND order_date > (FROM report) - 28
    GROUP BY product_id
)
SELECT product_id, coalesce(last_stock, 0)::BIGINT AS on_hand,
    coalesce(units, 0) / 28 AS daily_units,
    if(on_hand > 0, on_hand / nullif(daily_units, 0), 0) AS cover_days,
    coalesce(days_out, 0)::BIGINT AS out_of_stock_days
FROM stocked FULL JOIN sold USING (product_id)
