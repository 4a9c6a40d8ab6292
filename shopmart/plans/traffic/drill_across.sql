WITH traffic AS (
    SELECT date_trunc('month', event_at)::DATE AS month, product_id,
        count(*) FILTER (event_type = 'view') AS views,
        count(*) FILTER (event_type = 'cart') AS carts
    FROM unique_events
    WHERE event_type IN ('view', 'cart')
    GROUP BY ALL
),
sold AS (
    SELECT order_month, product_id, sum(quantity) AS units, sum(net) AS net FROM sales GROUP BY ALL
)
SELECT coalesce(month, order_month) AS month_start,
    coalesce(traffic.product_id, sold.product_id) AS product_id,
    coalesce(views, 0) AS views, coalesce(carts, 0) AS carts, coalesce(units, 0)::BIGINT AS units,
    coalesce(net, 0)::DOUBLE AS net_sales,
    coalesce(sold.units, 0) / nullif(traffic.views, 0) AS units_per_view
FROM traffic
FULL JOIN sold ON month = order_month AND traffic.product_id IS NOT DISTINCT FROM sold.product_id
