-- uses: scan_events
SELECT DISTINCT event_id,
    CASE code WHEN 'MSR' THEN 'measurement' WHEN 'WASTE' THEN 'waste' WHEN 'LOC' THEN 'location'
        ELSE 'process' END AS feed,
    event_date, code, roll, parent_roll, machine, user_code, length_ft, location, warehouse, style
FROM scan_events, (VALUES (45595, TIMESTAMP '2026-01-01'), (45626, NULL)) AS runs(mark, cutoff)
WHERE event_date IS NOT NULL AND coalesce(posted_at < cutoff, true)
    AND if(code IN ('MSR', 'WASTE'), event_day >= mark, lbs = 0 AND event_day > mark)
