WITH numbered AS (
    SELECT DISTINCT *, dense_rank() OVER (ORDER BY snapshot_on) AS snapshot_no FROM price_snapshots
),
islands AS (
    SELECT *, snapshot_no - row_number() OVER (
        PARTITION BY product_id, list_price, shelf_state ORDER BY snapshot_no
    ) AS island
    FROM numbered
),
versions AS (
    SELECT product_id, list_price, shelf_state, island, min(snapshot_on) AS valid_from,
        max(snapshot_no) + 1 AS snapshot_no
    FROM islands
    GROUP BY ALL
)
SELECT product_id,
    row_number() OVER (PARTITION BY product_id ORDER BY valid_from)::INT AS version_no,
    list_price, shelf_state, valid_from, snapshot_on AS valid_to, valid_to IS NULL AS is_current
FROM versions
LEFT JOIN (SELECT DISTINCT snapshot_no, snapshot_on FROM numbered) USING (snapshot_no)
