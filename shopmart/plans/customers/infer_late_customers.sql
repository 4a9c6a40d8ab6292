SELECT customer_id, false AS is_inferred, segment, country_code, signed_up_on AS known_since
FROM shop_customers
UNION ALL
SELECT customer_id, true, 'Unknown', ship_country, order_date
FROM dated_orders ANTI JOIN shop_customers USING (customer_id)
WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY ordered_at, order_id) = 1
