-- Tries every shift of every nearby report day.
-- uses: scan_events, machine_shifts
WITH candidates AS (FROM machine_shifts, (VALUES (-1), (0), (1), (2)) AS t(days_on))
SELECT e.*, event_date + days_on AS report_day, shift
FROM scan_events AS e
LEFT JOIN candidates AS c ON c.machine = e.machine
    AND event_time >= event_date + days_on + to_seconds(opens)
    AND event_time < event_date + days_on + to_seconds(closes)
WHERE event_time IS NOT NULL AND code IN ('CUT', 'CBL') AND warehouse = '80'
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY shift) = 1
