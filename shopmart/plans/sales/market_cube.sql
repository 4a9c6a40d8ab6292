SELECT grouping(region_name, segment, channel)::INT AS grouping_level, region_name, segment,
    channel, count(DISTINCT order_id) AS order_count, count(DISTINCT customer_id) AS buyers,
    coalesce(sum(quantity), 0)::BIGINT AS units, coalesce(sum(net), 0)::DOUBLE AS net_sales
FROM sales
LEFT JOIN shop_customers USING (customer_id)
LEFT JOIN shop_countries ON ship_country = shop_countries.country_code
GROUP BY CUBE (region_name, segment, channel)
