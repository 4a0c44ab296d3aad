-- uses: yarn_production_report, yarn_planner_refresh
WITH weekly AS (
    FROM (SELECT * REPLACE (printf('rec_w%02d', week) AS week) FROM yarn_planner_refresh)
    PIVOT (sum(recommended) FOR week IN (rec_w01, rec_w02, rec_w03, rec_w04, rec_w05, rec_w06,
        rec_w07, rec_w08, rec_w09, rec_w10, rec_w11, rec_w12, rec_w13, rec_w14, rec_w15, rec_w16,
        rec_w17, rec_w18, rec_w19, rec_w20))
)
SELECT planning_group, color_group, scheduled, produced, remaining, open_lines,
    coalesce(COLUMNS('^rec_w'), 0)
FROM yarn_production_report LEFT JOIN weekly USING (planning_group, color_group)
WHERE level = 'color_group'
