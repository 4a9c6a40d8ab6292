SELECT 'order_lines' AS child_table, 'order_id' AS child_column, line_id AS child_id,
    order_id AS missing_id
FROM order_lines ANTI JOIN shop_orders USING (order_id)
UNION
SELECT 'order_lines', 'product_id', line_id, product_id
FROM order_lines ANTI JOIN shop_products USING (product_id) WHERE product_id IS NOT NULL
UNION
SELECT 'shop_events', 'order_id', event_id, order_id
FROM shop_events ANTI JOIN shop_orders USING (order_id) WHERE order_id IS NOT NULL
UNION
SELECT 'shop_orders', 'customer_id', order_id, customer_id
FROM shop_orders ANTI JOIN shop_customers USING (customer_id) WHERE customer_id IS NOT NULL
UNION
SELECT 'shop_products', 'category_id', product_id, category_id
FROM shop_products ANTI JOIN product_categories USING (category_id) WHERE category_id IS NOT NULL
