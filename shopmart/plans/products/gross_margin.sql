WITH weighted AS (
    SELECT *, (coalesce(shipping_fee, 0)::DECIMAL(24, 2) * 100)::HUGEINT AS fee,
        if(max(gross_amount) OVER (PARTITION BY order_id) > 0,
            (greatest(gross_amount, 0)::DECIMAL(24, 2) * 100)::HUGEINT, 1) AS weight
    FROM sales
),
shares AS (
    SELECT *, abs(fee) * weight // sum(weight) OVER (PARTITION BY order_id) AS cents,
        abs(fee) * weight % sum(weight) OVER (PARTITION BY order_id) AS lost
    FROM weighted
),
charged AS (
    SELECT *, sign(fee) * (cents + (
        row_number() OVER (PARTITION BY order_id ORDER BY lost DESC, line_id)
        <= abs(fee) - sum(cents) OVER (PARTITION BY order_id))::INT) AS fee_cents
    FROM shares
),
line_costs AS (
    SELECT line_id, quantity * arg_max(unit_cost, (valid_from, cost_id))::DECIMAL(24, 2) AS cost
    FROM sales JOIN product_costs USING (product_id)
    WHERE unit_cost IS NOT NULL AND valid_from <= order_date
        AND (valid_to IS NULL OR order_date < valid_to)
    GROUP BY line_id, quantity
)
SELECT order_month, product_id, count(*) - count(cost) AS uncosted_lines,
    sum(net)::DOUBLE AS net_sales, coalesce(sum(cost), 0)::DOUBLE AS cost_of_goods,
    sum(fee_cents) / 100 AS shipping_fees,
    if(uncosted_lines = 0, sum(net - cost - fee_cents::BIGINT * 0.01)::DOUBLE, NULL) AS margin,
    margin / nullif(net_sales, 0) AS margin_rate
FROM charged LEFT JOIN line_costs USING (line_id)
GROUP BY order_month, product_id
