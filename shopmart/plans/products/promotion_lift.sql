WITH states AS (
    SELECT DISTINCT product_id, date_trunc('quarter', snapshot_on)::DATE AS quarter_start,
        shelf_state
    FROM price_snapshots
    QUALIFY snapshot_on = min(snapshot_on) OVER (PARTITION BY product_id, quarter_start)
),
sold AS (
    SELECT product_id, date_trunc('quarter', order_date)::DATE AS quarter_start,
        sum(greatest(quantity, 0)) AS units
    FROM sales
    GROUP BY ALL
),
quarters AS (FROM states LEFT JOIN sold USING (product_id, quarter_start)),
compared AS (
    SELECT later.quarter_start, category_id, later.shelf_state, count(*) AS products,
        coalesce(sum(earlier.units), 0)::BIGINT AS units_before,
        coalesce(sum(later.units), 0)::BIGINT AS units_during
    FROM quarters earlier JOIN quarters later USING (product_id)
    JOIN shop_products USING (product_id)
    WHERE earlier.shelf_state = 'regular'
        AND later.quarter_start = earlier.quarter_start + INTERVAL 3 MONTH
    GROUP BY ALL
)
SELECT p.*, coalesce(c.products, 0) AS control_products,
    coalesce(c.units_before, 0) AS control_before, coalesce(c.units_during, 0) AS control_during,
    p.units_before::DOUBLE * control_during / nullif(control_before, 0) AS expected_units,
    p.units_during / nullif(expected_units, 0) AS lift
FROM compared p
LEFT JOIN compared c ON c.shelf_state = 'regular' AND c.quarter_start = p.quarter_start
    AND c.category_id IS NOT DISTINCT FROM p.category_id
WHERE p.shelf_state IN ('featured', 'clearance')
