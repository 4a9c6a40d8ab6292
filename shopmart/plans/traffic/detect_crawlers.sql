WITH days AS (
    SELECT visitor_id, count(*) AS events, count(DISTINCT hour(event_at)) AS hours
    FROM unique_events
    WHERE visitor_id IS NOT NULL
    GROUP BY visitor_id, event_at::DATE
)
SELECT visitor_id, sum(events)::BIGINT AS event_count, count(*) AS active_days,
    max(hours)::INT AS peak_hours, max(events) AS peak_events
FROM days
GROUP BY visitor_id
HAVING peak_hours >= 16 OR peak_events >= 1000
