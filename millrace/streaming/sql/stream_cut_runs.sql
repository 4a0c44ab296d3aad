-- uses: scan_events
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY machine, event_date ORDER BY event_time, event_id)
        AS n,
        n - row_number() OVER (
            PARTITION BY machine, event_date, parent_roll ORDER BY event_time, event_id) AS run
    FROM scan_events WHERE code = 'CUT' AND event_time IS NOT NULL
)
SELECT arg_min(event_id, n) AS first_event_id, machine, parent_roll, min(event_time) AS started,
    max(event_time) AS ended, count(*) AS cuts, sum(length_ft) AS cut_ft
FROM numbered GROUP BY machine, event_date, parent_roll, run
