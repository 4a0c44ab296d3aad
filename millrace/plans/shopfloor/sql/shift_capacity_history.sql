-- uses: cut_earned_minutes, machine_shifts
WITH worked AS (
    SELECT report_day, machine, shift, count(*) AS n,
        sum(coalesce(cut_min, 0) + coalesce(eject_min, 0) + coalesce(measure_min, 0)) AS earned
    FROM cut_earned_minutes GROUP BY ALL
), staffed AS (
    FROM machine_shifts, (SELECT DISTINCT report_day FROM worked)
    WHERE machine IN (SELECT machine FROM worked)
)
SELECT report_day, machine, shift,
    report_day + to_seconds(opens + 3600) AS shift_start,
    report_day + to_seconds(closes + 3600) AS shift_end, hours,
    CASE WHEN machine = 'C0001' AND shift = 1 THEN 7.5
        WHEN machine = 'C0001' AND shift = 2 AND report_day >= DATE '2025-12-01' THEN 10
        END AS override_hours,
    60 * coalesce(override_hours, hours)::DOUBLE AS available_min, coalesce(n, 0) AS cuts,
    coalesce(earned, 0)::DOUBLE AS earned_min, earned_min / available_min AS efficiency
FROM staffed LEFT JOIN worked USING (report_day, machine, shift)
