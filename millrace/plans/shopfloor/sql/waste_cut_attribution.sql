-- uses: scan_events
SELECT event_id, user_code, event_time, length_ft, source.machine,
    source.event_id AS source_event_id,
    date_diff('second', source.event_time, event_time) AS gap_seconds
FROM (
    SELECT *, last_value(if(code IN ('CUT', 'CBL') AND machine <> '' AND user_code <> '', e, NULL)
        IGNORE NULLS) OVER (PARTITION BY user_code ORDER BY event_time, event_id) AS source
    FROM scan_events AS e WHERE event_time IS NOT NULL
)
WHERE code = 'WASTE'
