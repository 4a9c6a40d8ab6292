WITH marked AS (
    SELECT *, coalesce(event_at > lag(event_at) OVER (
        PARTITION BY visitor_id ORDER BY event_at
    ) + INTERVAL 30 MINUTE, true) AS opens
    FROM timely_events
    WHERE visitor_id IS NOT NULL
),
numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY visitor_id ORDER BY event_at) AS session_no
    FROM marked
)
SELECT visitor_id, min(event_at) AS session_start, max(event_at) AS session_end,
    count(*) AS event_count, count(*) FILTER (event_type = 'view') AS views,
    count(*) FILTER (event_type = 'cart') AS carts,
    count(*) FILTER (event_type = 'purchase') > 0 AS converted
FROM numbered
GROUP BY visitor_id, session_no
