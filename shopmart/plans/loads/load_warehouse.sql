WITH checked AS (
    SELECT order_month, dated_orders.order_id, line_id, quantity, net,
        shop_customers.customer_id, shop_products.product_id,
        order_month IS NOT NULL AND coalesce(discount_rate, 0) BETWEEN 0 AND 1 AS loads
    FROM lines
    FULL JOIN dated_orders USING (order_id)
    LEFT JOIN shop_customers USING (customer_id)
    LEFT JOIN shop_products USING (product_id)
)
SELECT order_month, count(DISTINCT order_id) AS order_count,
    count(line_id) FILTER (loads) AS loaded_lines,
    count(line_id) FILTER (NOT loads) AS rejected_lines,
    count(line_id) FILTER (loads AND coalesce(customer_id, -1) = -1) AS unknown_customer_lines,
    count(line_id) FILTER (loads AND coalesce(product_id, -1) = -1) AS unknown_product_lines,
    coalesce(sum(quantity) FILTER (loads), 0)::BIGINT AS units,
    coalesce(sum(net) FILTER (loads), 0)::DOUBLE AS net_sales
FROM checked
GROUP BY order_month
