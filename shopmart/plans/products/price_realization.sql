-- A sale is valued by the latest copy of the catalogue that was taken on or before its day.
WITH valued AS (
    SELECT order_month, shelf_state, quantity, gross_amount, net,
        quantity * list_price::DECIMAL(28, 2) AS at_list
    FROM sales
    ASOF JOIN (SELECT DISTINCT snapshot_on FROM price_snapshots) ON order_date >= snapshot_on
    JOIN (SELECT DISTINCT * FROM price_snapshots) USING (product_id, snapshot_on)
    WHERE quantity > 0 AND list_price IS NOT NULL
)
SELECT order_month, shelf_state, sum(quantity)::BIGINT AS units,
    sum(at_list)::DOUBLE AS list_value, sum(at_list - gross_amount)::DOUBLE AS markdowns,
    sum(gross_amount - net)::DOUBLE AS discounts, sum(net)::DOUBLE AS net_sales,
    net_sales / nullif(list_value, 0) AS realized_share
FROM valued
GROUP BY order_month, shelf_state
