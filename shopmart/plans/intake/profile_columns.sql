WITH order_line_profile AS (
    SELECT 'order_lines' AS table_name, {
        'row_count': count(*), 'null_count': count(*) - count(COLUMNS(*)),
        'distinct_count': count(DISTINCT COLUMNS(*)),
        'min_value': min(COLUMNS(*))::TEXT, 'max_value': max(COLUMNS(*))::TEXT
    }
    FROM order_lines
),
customer_profile AS (
    SELECT 'shop_customers' AS table_name, {
        'row_count': count(*), 'null_count': count(*) - count(COLUMNS(*)),
        'distinct_count': count(DISTINCT COLUMNS(*)),
        'min_value': min(COLUMNS(*))::TEXT, 'max_value': max(COLUMNS(*))::TEXT
    }
    FROM shop_customers
)
SELECT table_name, column_name, unnest(profile)
FROM order_line_profile UNPIVOT (profile FOR column_name IN (COLUMNS(* EXCLUDE table_name)))
UNION ALL
SELECT table_name, column_name, unnest(profile)
FROM customer_profile UNPIVOT (profile FOR column_name IN (COLUMNS(* EXCLUDE table_name)))
