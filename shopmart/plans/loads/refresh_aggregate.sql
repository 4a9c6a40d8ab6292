WITH touched AS (
    SELECT order_month FROM sales SEMI JOIN order_corrections USING (order_id)
    UNION
    SELECT order_month FROM restated_lines
)
SELECT order_month, product_id, count(*) AS line_count, count(DISTINCT order_id) AS order_count,
    sum(quantity)::BIGINT AS units, sum(net)::DOUBLE AS net_sales,
    order_month IN (SELECT order_month FROM touched) AS refreshed
FROM corrected_sales
GROUP BY order_month, product_id
