WITH volumes AS (
    SELECT product_id, date_trunc('quarter', order_date) AS quarter, sum(quantity) AS units
    FROM sales
    GROUP BY ALL
),
prices AS (
    SELECT product_id, date_trunc('quarter', snapshot_on) AS quarter, list_price AS price
    FROM price_snapshots
    QUALIFY row_number() OVER (PARTITION BY product_id, quarter ORDER BY snapshot_on) = 1
),
centred AS (
    SELECT product_id, ln(price) - avg(ln(price)) OVER own AS x,
        ln(units) - avg(ln(units)) OVER own AS y
    FROM volumes JOIN prices USING (product_id, quarter)
    WHERE units > 0 AND price > 0
    WINDOW own AS (PARTITION BY product_id)
    QUALIFY count(DISTINCT price) OVER own >= 2
)
SELECT category_id, count(DISTINCT product_id) AS products, count(*) AS observations,
    round(sum(x * y) / sum(x * x), 8) AS elasticity
FROM centred JOIN shop_products USING (product_id)
GROUP BY category_id
