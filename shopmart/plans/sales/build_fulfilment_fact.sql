WITH progress AS (
    SELECT order_id, order_date, order_status, count(line_id) AS line_count,
        count(line_id) FILTER (shipped_on IS NULL) AS open_lines,
        count(*) FILTER (is_returned) AS returned_lines, min(shipped_on) AS first_shipped_on,
        CASE WHEN open_lines = 0 THEN max(shipped_on) END AS completed_on
    FROM dated_orders LEFT JOIN lines USING (order_id)
    GROUP BY order_id, order_date, order_status
)
SELECT *, (first_shipped_on - order_date)::INT AS days_to_first_shipment,
    (completed_on - order_date)::INT AS days_to_completion,
    CASE WHEN open_lines = line_count THEN 'open' WHEN open_lines > 0 THEN 'partial'
        ELSE 'fulfilled' END AS status_by_lines
FROM progress
