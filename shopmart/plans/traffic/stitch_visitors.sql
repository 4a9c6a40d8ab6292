SELECT visitor_id,
    last(customer_id ORDER BY event_at, event_id) FILTER (customer_id IS NOT NULL) AS customer_id,
    count(DISTINCT customer_id) > 1 AS is_shared, count(customer_id) AS signed_in_events,
    count(*) FILTER (customer_id IS NULL) AS anonymous_events
FROM unique_events
WHERE visitor_id IS NOT NULL
GROUP BY visitor_id
HAVING signed_in_events > 0
