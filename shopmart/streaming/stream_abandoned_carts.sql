WITH used AS (
    SELECT *, event_at + INTERVAL 2 HOUR AS deadline FROM timely_events WHERE visitor_id IS NOT NULL
)
SELECT event_id, visitor_id, product_id, deadline AS abandoned_at
FROM used cart
WHERE event_type = 'cart' AND deadline < (SELECT max(event_at) FROM used) AND NOT EXISTS (
    SELECT 1 FROM used later
    WHERE later.visitor_id = cart.visitor_id
        AND later.event_at BETWEEN cart.event_at AND cart.deadline
        AND (later.event_type = 'purchase' OR later.event_type = 'cart'
            AND (later.event_at, later.event_id) > (cart.event_at, cart.event_id))
)
