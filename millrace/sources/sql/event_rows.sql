-- Every delivery in the scan log, cleaned.
SELECT
    event_id, hhmmss, posted_at,
    trim(coalesce(COLUMNS(['roll', 'parent_roll', 'machine', 'code', 'user_code', 'location',
        'warehouse', 'style', 'color', 'size', 'back']), ''), E' \t\r\n' || chr(160)),
    coalesce(COLUMNS(['event_day', 'feet', 'inches', 'lbs']), 0)
FROM floor_events
