WITH steps AS (
    SELECT event_type, payload,
        CASE WHEN lead(event_at) OVER visit <= event_at + INTERVAL 30 MINUTE
            THEN lead(event_type) OVER visit END AS next_type
    FROM unique_events
    WHERE visitor_id IS NOT NULL
    WINDOW visit AS (PARTITION BY visitor_id ORDER BY event_at, event_id)
)
SELECT lower(trim(payload ->> 'q', ' ')) AS term, count(*) AS searches,
    count(*) FILTER (next_type IN ('view', 'cart')) AS found,
    count(*) FILTER (next_type = 'search') AS retried,
    count(*) FILTER (next_type IS NULL) AS abandoned, found / searches AS success_rate
FROM steps
WHERE event_type = 'search' AND json_type(payload, 'q') = 'VARCHAR' AND term <> ''
GROUP BY term
