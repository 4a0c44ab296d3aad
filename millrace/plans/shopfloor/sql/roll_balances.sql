-- Carries running sums along each trail, and takes their differences from balance to balance.
-- uses: scan_events
WITH trails AS (
    SELECT if(code = 'CUT', parent_roll, roll) AS tag, event_time, event_id, code, machine,
        user_code, feet::BIGINT * 12 + inches AS size,
        sum(if(code = 'CUT', feet::BIGINT * 12 + inches, 0)) OVER so_far AS all_cut,
        sum(if(code = 'WASTE', feet::BIGINT * 12 + inches, 0)) OVER so_far AS all_waste
    FROM scan_events WHERE event_time IS NOT NULL AND code IN ('CBL', 'CUT', 'WASTE')
    WINDOW so_far AS (PARTITION BY tag ORDER BY event_time, event_id)
)
SELECT *, row_number() OVER trail AS n, all_cut - lag(all_cut) OVER trail AS cut,
    all_waste - lag(all_waste) OVER trail AS waste,
    (lag(size + all_cut + all_waste) OVER trail - size - all_cut - all_waste)::BIGINT AS gap
FROM trails WHERE code = 'CBL' AND tag <> ''
WINDOW trail AS (PARTITION BY tag ORDER BY event_time, event_id)
