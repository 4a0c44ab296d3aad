-- uses: cuts_by_view, machine_shifts
WITH loads AS (
    SELECT seen, report_day, machine, shift, hours, count(*) FILTER (is_first) AS rolls,
        count(*) AS cuts, cuts / nullif(rolls, 0) AS cuts_per_roll,
        coalesce(sum(cut_min) + sum(eject_min) + sum(measure_min), 0) AS earned_min,
        earned_min / (60 * hours) AS efficiency, cuts / hours AS cuts_per_hour,
        count(*) FILTER (is_last AND run_cuts = 1) AS runs_1,
        count(*) FILTER (is_last AND run_cuts = 2) AS runs_2,
        count(*) FILTER (is_last AND run_cuts BETWEEN 3 AND 5) AS runs_3_to_5,
        count(*) FILTER (is_last AND run_cuts > 5) AS runs_6_up
    FROM cuts_by_view JOIN machine_shifts USING (machine, shift)
    WHERE seen = 'early' OR seen = 'all' AND report_day >= DATE '2025-12-01'
    GROUP BY seen, report_day, machine, shift, hours
)
SELECT * EXCLUDE (seen),
    CASE WHEN count(*) OVER a_shift = 2 THEN 'updated' WHEN seen = 'all' THEN 'inserted'
        ELSE 'kept' END AS action
FROM loads WINDOW a_shift AS (PARTITION BY report_day, machine, shift)
QUALIFY seen = min(seen) OVER a_shift
