SELECT upper(nullif(trim(brand, ' '), '')) AS brand, count(*) AS line_count,
    count(*) FILTER (is_returned) AS returned_lines, returned_lines / line_count AS line_rate,
    sum(if(is_returned, quantity, 0)) / nullif(sum(quantity), 0) AS unit_rate,
    sum(if(is_returned, net, 0))::DOUBLE / nullif(sum(net), 0) AS sales_rate
FROM lines LEFT JOIN shop_products USING (product_id)
GROUP BY 1
