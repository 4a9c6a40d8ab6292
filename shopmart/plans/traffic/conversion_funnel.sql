WITH RECURSIVE steps (step_no, step_name) AS (
    VALUES (1, 'view'), (2, 'cart'), (3, 'checkout'), (4, 'purchase')
),
progress AS (
    SELECT 1 AS step_no, visitor_id, min(event_at) AS started_at, min(event_at) AS reached_at
    FROM shop_events
    WHERE event_type = 'view' AND visitor_id IS NOT NULL
    GROUP BY visitor_id
    UNION ALL
    SELECT steps.step_no, visitor_id, started_at, min(event_at)
    FROM progress
    JOIN steps ON steps.step_no = progress.step_no + 1
    JOIN shop_events USING (visitor_id)
    WHERE event_type = step_name AND event_at > reached_at
        AND event_at <= started_at + INTERVAL 24 HOUR
    GROUP BY ALL
),
counts AS (
    SELECT step_no, step_name, count(visitor_id) AS visitors
    FROM steps LEFT JOIN progress USING (step_no)
    GROUP BY ALL
)
SELECT *, visitors / nullif(first(visitors) OVER (ORDER BY step_no), 0) AS share_of_first,
    visitors / nullif(lag(visitors) OVER (ORDER BY step_no), 0) AS share_of_previous
FROM counts
