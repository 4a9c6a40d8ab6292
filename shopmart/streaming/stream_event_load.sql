SELECT event_id, event_at::DATE AS event_date, event_type, visitor_id,
    payload ->> 'device' AS device, payload ->> 'campaign' AS campaign,
    payload ->> 'q' AS search_text, props IS NOT NULL AND payload IS NULL AS quarantined
FROM unique_events
