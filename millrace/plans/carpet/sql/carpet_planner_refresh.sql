-- uses: exact_projection, exact_plan, inventory_position, product_specs, group_run_sizes
-- uses: roll_recommendations
WITH balances AS (
    FROM (
        SELECT style, color, size, back, printf('w%02d', week) AS name,
            (netted_close + coalesce(sum(order_lf) OVER (
                PARTITION BY style, color, size, back ORDER BY week), 0))::DOUBLE AS balance
        FROM exact_projection LEFT JOIN exact_plan USING (style, color, size, back, week)
    )
    PIVOT (sum(balance) FOR name IN (w01, w02, w03, w04, w05, w06, w07, w08, w09, w10,
        w11, w12, w13, w14, w15, w16, w17, w18, w19, w20))
)
SELECT planning_group, color_group, style, color, size, back,
    row_number() OVER (PARTITION BY planning_group
        ORDER BY round(group_cover, 10), color_group, style, color, size, back) AS sort_no,
    style_name, machine_description, avg_lf, position_lf, cover, run_size, group_cover, rolls,
    recommended_lf, updated_cover, COLUMNS('^w\d\d$')
FROM inventory_position
JOIN group_run_sizes USING (planning_group, color_group)
JOIN product_specs USING (planning_group, color_group, style, color, size, back)
JOIN roll_recommendations USING (planning_group, color_group, style, color, size, back)
JOIN balances USING (style, color, size, back)
