-- Each branch gives a table's name, whether its rows may repeat, and per row its key, its content
-- and a concatenation of the required columns, which is null if any of them is.
WITH all_rows (table_name, may_repeat, key, content, required) AS (
    SELECT 'order_lines', true, line_id::TEXT, to_json(t),
        line_id || order_id || quantity || gross_amount FROM order_lines t
    UNION ALL SELECT 'shop_orders', false, order_id::TEXT, to_json(t),
        order_id || ordered_at || loaded_at || order_status FROM shop_orders t
    UNION ALL SELECT 'order_corrections', true, [line_id, batch_no]::TEXT, to_json(t),
        line_id || batch_no || order_id || ordered_at || quantity || gross_amount || is_deleted
        FROM order_corrections t
    UNION ALL SELECT 'shop_customers', false, customer_id::TEXT, to_json(t),
        customer_id || account_no || signed_up_on FROM shop_customers t
    UNION ALL SELECT 'customer_changes', true, change_id::TEXT, to_json(t),
        change_id || customer_id || effective_on || recorded_at || is_deleted
        FROM customer_changes t
    UNION ALL SELECT 'shop_products', false, product_id::TEXT, to_json(t),
        product_id || sku FROM shop_products t
    UNION ALL SELECT 'price_snapshots', true, (product_id, snapshot_on)::TEXT, to_json(t),
        product_id || snapshot_on FROM price_snapshots t
    UNION ALL SELECT 'product_costs', true, cost_id::TEXT, to_json(t),
        cost_id || product_id || valid_from FROM product_costs t
    UNION ALL SELECT 'stock_movements', true, movement_id::TEXT, to_json(t),
        movement_id || product_id || moved_on || booked_on || movement_type || quantity
        FROM stock_movements t
    UNION ALL SELECT 'shop_events', true, event_id::TEXT, to_json(t),
        event_id || event_at || received_at || event_type FROM shop_events t
    UNION ALL SELECT 'dirty_lines', false, record_id::TEXT, to_json(t),
        record_id || received_at FROM dirty_lines t
    UNION ALL SELECT 'feed_records', false, record_id::TEXT, to_json(t),
        record_id || file_name || file_format || raw_text FROM feed_records t
    UNION ALL SELECT 'product_categories', false, category_id::TEXT, to_json(t),
        category_id || category_name FROM product_categories t
    UNION ALL SELECT 'shop_countries', false, country_code, to_json(t),
        country_code || country_name FROM shop_countries t
),
keys AS (
    SELECT table_name, may_repeat, count(*) AS copies, count(DISTINCT content) AS versions,
        count(*) FILTER (required IS NULL) AS incomplete
    FROM all_rows
    GROUP BY table_name, may_repeat, key
)
SELECT table_name, sum(copies)::BIGINT AS row_count, sum(incomplete)::BIGINT AS incomplete_rows,
    sum(copies - 1)::BIGINT AS repeated_rows, count(*) FILTER (versions > 1) AS conflicting_keys,
    incomplete_rows + conflicting_keys = 0 AND (may_repeat OR repeated_rows = 0) AS passed
FROM keys
GROUP BY table_name, may_repeat
