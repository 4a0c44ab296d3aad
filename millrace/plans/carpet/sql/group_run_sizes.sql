-- uses: exact_positions
WITH twelfths AS (
    SELECT planning_group, color_group, sum(avg_lf * face_wt) AS f, sum(position_lf * face_wt) AS p
    FROM exact_positions GROUP BY ALL
)
SELECT planning_group, color_group, f / 12 AS forecast_lbs, p / 12 AS position_lbs,
    if(f = 0, 0, p / f) AS group_cover,
    CASE WHEN f >= 1500 * 12 THEN 'creel' WHEN f BETWEEN 300 * 12 AND 1499 * 12 THEN 'beam'
        WHEN f BETWEEN 150 * 12 AND 299 * 12 THEN 'half_beam' ELSE 'quarter_beam' END AS run_size,
    CASE run_size WHEN 'creel' THEN 16700 WHEN 'beam' THEN 7000 WHEN 'half_beam' THEN 3500
        ELSE 1750 END AS run_lbs,
    run_lbs * if(f > 0 AND run_lbs * 12 < 8 * f, 2, 1) AS production_lbs,
    if(f > 0, production_lbs / forecast_lbs, 8) AS target_weeks
FROM twelfths
