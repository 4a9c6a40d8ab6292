SELECT product_id, category_id, sum(net)::DOUBLE AS net_sales,
    net_sales / nullif(sum(sum(net)) OVER (PARTITION BY category_id), 0) AS share_of_category,
    net_sales / nullif(sum(sum(net)) OVER (), 0) AS share_of_total
FROM lines LEFT JOIN shop_products USING (product_id)
GROUP BY product_id, category_id
