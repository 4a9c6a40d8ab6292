WITH products AS (
    SELECT product_id, sum(net) AS net FROM lines WHERE product_id IS NOT NULL GROUP BY product_id
)
SELECT product_id, net::DOUBLE AS net_sales, row_number() OVER ranking AS place,
    (sum(net) OVER ranking - net)::DOUBLE / nullif(sum(net) OVER (), 0) AS share_before,
    CASE WHEN share_before < 0.8 THEN 'A' WHEN share_before < 0.95 THEN 'B' ELSE 'C' END
        AS abc_class
FROM products
WINDOW ranking AS (ORDER BY net DESC, product_id)
