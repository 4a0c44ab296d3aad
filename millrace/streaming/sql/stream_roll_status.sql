-- uses: scan_events
SELECT roll, count(*) OVER a_roll AS events, min(event_time) OVER a_roll AS first_seen,
    event_time AS last_seen, code, location, warehouse, length_ft
FROM scan_events WHERE roll <> '' AND event_time IS NOT NULL
WINDOW a_roll AS (PARTITION BY roll)
QUALIFY row_number() OVER (a_roll ORDER BY event_time DESC, event_id DESC) = 1
