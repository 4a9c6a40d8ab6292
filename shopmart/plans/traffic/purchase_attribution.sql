WITH touches AS (
    SELECT visitor_id, event_at AS touched_at, event_id AS touch_id,
        payload ->> 'campaign' AS campaign
    FROM unique_events
    WHERE json_type(payload, 'campaign') = 'VARCHAR' AND campaign <> ''
)
SELECT event_id, amount, count(touch_id) AS touch_count,
    first(campaign ORDER BY touched_at, touch_id) AS first_campaign,
    last(campaign ORDER BY touched_at, touch_id) AS last_campaign
FROM (SELECT * FROM unique_events WHERE event_type = 'purchase') purchases
LEFT JOIN touches ON purchases.visitor_id = touches.visitor_id
    AND touched_at BETWEEN event_at - INTERVAL 168 HOUR AND event_at
GROUP BY event_id, amount
