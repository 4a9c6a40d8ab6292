WITH marked AS (
    SELECT *, coalesce(event_at > lag(event_at) OVER (
        PARTITION BY visitor_id ORDER BY event_at
    ) + INTERVAL 30 MINUTE, true) AS opens
    FROM unique_events
    WHERE visitor_id IS NOT NULL
),
numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY visitor_id ORDER BY event_at)::INT AS session_no
    FROM marked
)
SELECT visitor_id, session_no, min(event_at) AS session_start, max(event_at) AS session_end,
    count(*) AS event_count,
    coalesce(sum(amount) FILTER (event_type = 'purchase'), 0)::DOUBLE AS purchase_value
FROM numbered
GROUP BY ALL
