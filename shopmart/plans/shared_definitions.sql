-- The terms that the jobs' statements share.
WITH lines AS (
    SELECT DISTINCT *, gross_amount::DECIMAL(24, 2) * (1 - coalesce(discount_rate, 0)) AS net
    FROM order_lines
),
dated_orders AS (
    SELECT *, ordered_at::DATE AS order_date, date_trunc('month', ordered_at)::DATE AS order_month,
        year(ordered_at)::INT AS order_year
    FROM shop_orders
),
sales AS (
    SELECT * FROM lines JOIN dated_orders USING (order_id)
),
restated_lines AS (
    SELECT DISTINCT *, gross_amount::DECIMAL(24, 2) * (1 - coalesce(discount_rate, 0)) AS net,
        ordered_at::DATE AS order_date, date_trunc('month', ordered_at)::DATE AS order_month
    FROM order_corrections
    QUALIFY batch_no = max(batch_no) OVER (PARTITION BY order_id) AND NOT is_deleted
),
corrected_sales AS (
    SELECT order_id, line_id, order_date, order_month, product_id, quantity, net, batch_no
    FROM restated_lines
    UNION ALL
    SELECT order_id, line_id, order_date, order_month, product_id, quantity, net, NULL
    FROM sales ANTI JOIN order_corrections USING (order_id)
),
unique_events AS (
    SELECT *, CASE WHEN json_type(try_cast(props AS JSON)) = 'OBJECT' THEN props END AS payload
    FROM (SELECT DISTINCT * FROM shop_events)
),
timely_events AS (
    SELECT * FROM unique_events WHERE received_at <= event_at + INTERVAL 1 HOUR
),
-- Going through text rounds the number as it is written, not its binary approximation.
ledger_lines AS (
    SELECT *, try_cast(trunc(l_quantity) AS BIGINT) AS quantity,
        try_cast(l_extendedprice::TEXT AS DECIMAL(18, 2)) AS gross_amount,
        try_cast(l_discount::TEXT AS DECIMAL(4, 2)) AS discount_rate,
        try_cast(l_tax::TEXT AS DECIMAL(4, 2)) AS tax_rate,
        gross_amount::DECIMAL(24, 2) * (1 - discount_rate) AS net
    FROM lineitem
),
geography AS (
    SELECT n_nationkey, n_name, r_name FROM nation LEFT JOIN region ON n_regionkey = r_regionkey
)
