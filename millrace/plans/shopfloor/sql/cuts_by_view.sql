-- The cuts with their remnants and minutes, as seen on three earlier days and now ('all').
-- uses: shifted_events, machine_master
WITH RECURSIVE ordered AS (
    SELECT *, row_number() OVER (PARTITION BY seen, machine ORDER BY event_time, event_id) AS n
    FROM shifted_events, (
        VALUES ('october', DATE '2025-10-01'), ('december', DATE '2025-12-01'),
            ('early', DATE '2026-01-01'), ('all', NULL)
    ) AS t(seen, cutoff)
    WHERE seen = 'all' OR posted_at < cutoff
), ends AS (
    SELECT *, parent_roll IS DISTINCT FROM lag(parent_roll) OVER a_day AS is_first,
        parent_roll IS DISTINCT FROM lead(parent_roll) OVER a_day AS is_last
    FROM ordered WHERE code = 'CUT' AND shift IS NOT NULL
    WINDOW a_day AS (PARTITION BY seen, machine, report_day ORDER BY n)
), runs AS (
    SELECT *, sum(is_first::INT) OVER (PARTITION BY seen, machine, report_day ORDER BY n) AS run
    FROM ends
), followers(seen, machine, event_id, parent_roll, n, balance, place) AS (
    SELECT seen, machine, event_id, parent_roll, n, NULL::DOUBLE, '' FROM ends WHERE is_last
    UNION ALL
    SELECT f.seen, f.machine, f.event_id, f.parent_roll, o.n, o.length_ft, o.location
    FROM followers AS f
    JOIN ordered AS o ON o.seen = f.seen AND o.machine = f.machine AND o.n = f.n + 1
        AND o.code = 'CBL' AND o.roll = f.parent_roll
), remnants AS (
    SELECT seen, event_id, arg_min(balance, n) AS opening, arg_max(balance, n) AS closing,
        arg_max(place, n) AS place, arg_max(balance, n) FILTER (balance > 0) AS positive
    FROM followers WHERE balance IS NOT NULL GROUP BY ALL
), classified AS (
    SELECT seen, event_id, machine, report_day, shift, user_code, event_time, parent_roll,
        length_ft,
        is_first, is_last, count(*) OVER (PARTITION BY seen, machine, report_day, run) AS run_cuts,
        coalesce(opening <= 5, false) AS giveaway,
        coalesce(opening > 5 AND opening <= 30, false) AS short_roll,
        if(closing = 0, coalesce(positive, 0), NULL) AS gave_away_ft,
        if(closing <> 0 AND place = 'CUTTBL', closing, NULL) AS remeasured_ft,
        if(closing <> 0 AND place <> 'CUTTBL', closing, NULL) AS ejected_ft
    FROM runs LEFT JOIN remnants USING (seen, event_id)
)
SELECT c.*,
    if(speed > 0, if(is_first, first_min, subsequent_min)
        + (length_ft + coalesce(gave_away_ft, 0)) / speed, NULL) AS cut_min,
    if(speed > 0, if(is_last AND short_roll, m.eject_min, 0)::DOUBLE, NULL) AS eject_min,
    if(speed > 0, if(is_last AND NOT short_roll, m.measure_min + length_ft / speed, 0), NULL)
        AS measure_min
FROM classified AS c JOIN machine_master AS m USING (machine)
