WITH plausible AS (
    SELECT category_id, order_date, shipped_on, quantity
    FROM sales LEFT JOIN shop_products USING (product_id)
    WHERE shipped_on IS NULL OR shipped_on >= order_date
),
grid AS (
    SELECT category_id, unnest((
        SELECT generate_series(min(order_date), max(order_date), INTERVAL 1 DAY) FROM plausible
    ))::DATE AS calendar_date
    FROM (SELECT DISTINCT category_id FROM plausible)
)
SELECT grid.*, count(*) FILTER (order_date = calendar_date) AS opened_lines,
    count(*) FILTER (shipped_on = calendar_date) AS shipped_lines,
    count(quantity) FILTER (shipped_on IS DISTINCT FROM calendar_date) AS open_lines,
    coalesce(sum(quantity) FILTER (shipped_on IS DISTINCT FROM calendar_date), 0)::BIGINT
        AS open_units
FROM grid
LEFT JOIN plausible ON grid.category_id IS NOT DISTINCT FROM plausible.category_id
    AND calendar_date BETWEEN order_date AND coalesce(shipped_on, 'infinity')
GROUP BY ALL
