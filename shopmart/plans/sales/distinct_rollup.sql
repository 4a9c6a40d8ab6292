SELECT grouping(category_id, order_month)::INT AS grouping_level, category_id, order_month,
    count(DISTINCT customer_id) AS buyers, count(DISTINCT order_id) AS order_count
FROM sales LEFT JOIN shop_products USING (product_id)
GROUP BY CUBE (category_id, order_month)
