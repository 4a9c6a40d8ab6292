SELECT date_trunc('quarter', order_date)::DATE AS quarter_start, region_name,
    upper(nullif(trim(brand, ' '), '')) AS brand, count(DISTINCT order_id) AS order_count,
    count(DISTINCT customer_id) AS buyers, sum(quantity)::BIGINT AS units,
    sum(net)::DOUBLE AS net_sales
FROM sales
JOIN shop_customers USING (customer_id)
LEFT JOIN shop_countries ON ship_country = shop_countries.country_code
LEFT JOIN shop_products USING (product_id)
WHERE order_year = 2024 AND channel IN ('web', 'app')
    AND segment IN ('CONSUMER', 'FAMILY', 'PREMIUM')
GROUP BY ALL
HAVING order_count >= 2
