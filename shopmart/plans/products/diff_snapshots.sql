WITH numbered AS (
    SELECT DISTINCT *, dense_rank() OVER (ORDER BY snapshot_on DESC) AS age FROM price_snapshots
)
SELECT product_id,
    CASE
        WHEN earlier.age IS NULL THEN 'inserted'
        WHEN later.age IS NULL THEN 'deleted'
        WHEN earlier.list_price IS DISTINCT FROM later.list_price
            OR earlier.shelf_state IS DISTINCT FROM later.shelf_state THEN 'updated'
        ELSE 'unchanged'
    END AS change_type,
    earlier.list_price AS old_price, later.list_price AS new_price,
    earlier.shelf_state AS old_state, later.shelf_state AS new_state
FROM (SELECT * FROM numbered WHERE age = 2) earlier
FULL JOIN (SELECT * FROM numbered WHERE age = 1) later USING (product_id)
