WITH headers AS (
    SELECT order_id, header_total - coalesce(shipping_fee, 0) AS charged FROM shop_orders
),
totals AS (
    SELECT order_id, sum(net * (1 + coalesce(tax_rate, 0))) AS taxed FROM lines GROUP BY order_id
)
SELECT order_id, charged::DOUBLE AS header_amount, taxed::DOUBLE AS line_amount,
    (charged - taxed)::DOUBLE AS difference,
    CASE
        WHEN totals.order_id IS NULL THEN 'header_only'
        WHEN headers.order_id IS NULL THEN 'lines_only'
        WHEN abs(charged - taxed) <= 0.05 THEN 'match'
        ELSE 'mismatch'
    END AS outcome
FROM headers FULL JOIN totals USING (order_id)
