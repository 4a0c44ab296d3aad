-- The rolls that each cover policy gives each SKU.
-- uses: exact_positions
WITH policies(policy, minimum, target, spreadsheet) AS (
    VALUES ('current', 2, 8, false), ('fallback', 6, 6, false), ('spreadsheet', 6, 6, true)
), judged AS (
    SELECT *, ((target * avg_lf - position_lf) * 100000000)::HUGEINT AS gap,
        (roll_size * 100000000)::HUGEINT AS step,
        bool_or(avg_lf <> 0 AND position_lf * sign(avg_lf) < minimum * abs(avg_lf)
            OR avg_lf <> 0 AND NOT spreadsheet AND max_backorder > max_roll AND roll_size > max_roll
        ) OVER (PARTITION BY policy, planning_group, color_group) AS triggered
    FROM exact_positions, policies
)
SELECT *,
    CASE WHEN NOT triggered OR avg_lf <= 0 OR roll_size <= 0 OR gap < 0 THEN 0
        WHEN spreadsheet THEN gap // step + 1 ELSE (gap + step - 1) // step END::BIGINT AS rolls,
    rolls * roll_size AS recommended_lf
FROM judged
