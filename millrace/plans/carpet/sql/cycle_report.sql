-- uses: policy_rolls, group_run_sizes
WITH sums AS (
    SELECT planning_group, color_group, style, color, size, back,
        sum(COLUMNS(['avg_lf', 'assigned', 'reserved', 'backorder', 'on_order', 'stock',
            'position_lf', 'recommended_lf']))::DOUBLE,
        sum(rolls)::BIGINT AS rolls, sum(avg_lf * face_wt) / 12 AS avg_lbs,
        sum(position_lf * face_wt) / 12 AS position_lbs,
        sum(recommended_lf * face_wt) / 12 AS recommended_lbs
    FROM policy_rolls WHERE policy = 'current'
    GROUP BY GROUPING SETS ((planning_group), (planning_group, color_group),
        (planning_group, color_group, style, color, size, back))
)
SELECT planning_group,
    row_number() OVER (PARTITION BY planning_group ORDER BY round(group_cover, 10) NULLS LAST,
        color_group, style NULLS LAST, color, size, back) AS sort_no,
    CASE WHEN color_group IS NULL THEN 'planning_group' WHEN style IS NULL THEN 'color_group'
        ELSE 'sku' END AS level,
    color_group, style, color, size, back, avg_lf, avg_lbs, assigned, reserved, backorder, on_order,
    stock, position_lf, s.position_lbs, rolls, recommended_lf, recommended_lbs,
    coalesce(if(style IS NULL, s.position_lbs / nullif(avg_lbs, 0),
        position_lf / nullif(avg_lf, 0)), 0) AS cover,
    coalesce(if(style IS NULL, (s.position_lbs + recommended_lbs) / nullif(avg_lbs, 0),
        (position_lf + recommended_lf) / nullif(avg_lf, 0)), 0) AS updated_cover,
    run_size, target_weeks
FROM sums AS s LEFT JOIN group_run_sizes USING (planning_group, color_group)
