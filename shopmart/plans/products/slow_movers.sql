WITH listings AS (
    SELECT DISTINCT product_id, list_price,
        min(snapshot_on) OVER (PARTITION BY product_id) AS first_listed_on
    FROM price_snapshots
    QUALIFY snapshot_on = max(snapshot_on) OVER ()
),
last_sales AS (
    SELECT product_id, max(order_date) AS last_sold_on FROM sales WHERE quantity > 0 GROUP BY ALL
),
idle AS (
    SELECT *, ((SELECT max(order_date) FROM dated_orders) - last_sold_on)::INT AS idle_days
    FROM listings LEFT JOIN last_sales USING (product_id)
)
SELECT * FROM idle WHERE last_sold_on IS NULL OR idle_days >= 90
