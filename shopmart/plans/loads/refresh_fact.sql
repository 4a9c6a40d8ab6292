SELECT order_id, line_id, order_date, product_id, quantity, net::DECIMAL(24, 4) AS net_amount,
    batch_no
FROM corrected_sales
