-- What a single run from the first mark would have taken, less what the two runs took.
-- uses: scan_events, roll_activity_incremental
SELECT event_id,
    CASE code WHEN 'MSR' THEN 'measurement' WHEN 'WASTE' THEN 'waste' WHEN 'LOC' THEN 'location'
        ELSE 'process' END AS feed,
    event_date, code, roll, parent_roll, machine, user_code, length_ft, location, warehouse, style
FROM scan_events ANTI JOIN roll_activity_incremental USING (event_id)
WHERE if(code IN ('MSR', 'WASTE'), event_date >= DATE '2025-10-31',
    event_date > DATE '2025-10-31' AND lbs = 0)
