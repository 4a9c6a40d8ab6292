WITH weekly AS (
    SELECT product_id, ((SELECT max(order_date) FROM dated_orders) - order_date) // 7 AS age,
        sum(quantity) AS units
    FROM sales
    WHERE quantity > 0 AND product_id IS NOT NULL
    GROUP BY ALL
),
all_weeks AS (
    SELECT product_id, unnest(range(52)) AS age
    FROM (SELECT DISTINCT product_id FROM weekly WHERE age < 52)
)
SELECT product_id, count(units) AS selling_weeks, avg(coalesce(units, 0)) AS mean_units,
    stddev_pop(coalesce(units, 0)) / mean_units AS variation,
    CASE WHEN round(variation, 12) <= 0.5 THEN 'X' WHEN round(variation, 12) <= 1 THEN 'Y' ELSE 'Z'
    END AS xyz_class
FROM all_weeks LEFT JOIN weekly USING (product_id, age)
GROUP BY product_id
