SELECT row_number() OVER (ORDER BY sum(net) DESC, customer_id)::INT AS place, customer_id,
    customer_name, segment, count(DISTINCT order_id) AS order_count, sum(net)::DOUBLE AS net_sales
FROM sales LEFT JOIN shop_customers USING (customer_id)
WHERE customer_id IS NOT NULL
GROUP BY customer_id, customer_name, segment
QUALIFY place <= 100
