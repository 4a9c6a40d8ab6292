WITH weighted AS (
    SELECT line_id, order_id, product_id,
        (coalesce(shipping_fee, 0)::DECIMAL(24, 2) * 100)::HUGEINT AS fee,
        if(max(gross_amount) OVER (PARTITION BY order_id) > 0,
            (greatest(gross_amount, 0)::DECIMAL(24, 2) * 100)::HUGEINT, 1) AS weight
    FROM sales
),
shares AS (
    SELECT *, abs(fee) * weight // sum(weight) OVER (PARTITION BY order_id) AS cents,
        abs(fee) * weight % sum(weight) OVER (PARTITION BY order_id) AS lost
    FROM weighted
),
ranked AS (
    SELECT *, abs(fee) - sum(cents) OVER (PARTITION BY order_id) AS left_over,
        row_number() OVER (PARTITION BY order_id ORDER BY lost DESC, line_id) AS place
    FROM shares
)
SELECT line_id, order_id, product_id,
    ((sign(fee) * (cents + (place <= left_over)::INT))::BIGINT * 0.01)::DECIMAL(18, 2)
        AS allocated_fee
FROM ranked
