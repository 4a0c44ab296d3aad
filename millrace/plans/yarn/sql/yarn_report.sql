-- uses: exact_yarn_balance, designs_per_yarn, yarn_demand, yarn_planner_refresh
WITH weekly AS (
    FROM (SELECT yarn_type, yarn_color, printf('w%02d', week) AS week, balance
        FROM exact_yarn_balance)
    PIVOT (sum(balance) FOR week IN (w01, w02, w03, w04, w05, w06, w07, w08, w09, w10,
        w11, w12, w13, w14, w15, w16, w17, w18, w19, w20))
), overall AS (
    SELECT planning_group, color_group, yarn_type, yarn_color, fin_lbs + wip_lbs AS inventory,
        sum(arrivals) AS pending, sum(demand) AS demand
    FROM exact_yarn_balance GROUP BY ALL
), sums AS (
    SELECT planning_group, color_group, yarn_type, yarn_color,
        sum(coalesce(sku_count, 0))::BIGINT AS sku_count,
        sum(coalesce(lbs_per_week, 0)) AS lbs_per_week, sum(inventory) AS inventory,
        sum(pending) AS pending, sum(demand) / 12 AS demand, sum(COLUMNS('^w\d\d$')) / 12
    FROM overall JOIN weekly USING (yarn_type, yarn_color)
    LEFT JOIN designs_per_yarn USING (yarn_type, yarn_color)
    LEFT JOIN (SELECT DISTINCT yarn_type, yarn_color, lbs_per_week FROM yarn_demand)
        USING (yarn_type, yarn_color)
    GROUP BY GROUPING SETS ((planning_group), (planning_group, color_group),
        (planning_group, color_group, yarn_type, yarn_color))
)
SELECT planning_group,
    row_number() OVER (PARTITION BY planning_group
        ORDER BY color_group NULLS LAST, yarn_type NULLS LAST, yarn_color) AS sort_no,
    CASE WHEN color_group IS NULL THEN 'planning_group' WHEN yarn_type IS NULL THEN 'color_group'
        ELSE 'yarn' END AS level,
    color_group, yarn_type, yarn_color, sku_count, lbs_per_week, inventory, pending, demand,
    (
        SELECT sum(recommended) FROM yarn_planner_refresh AS r
        WHERE week = 5 AND s.yarn_type IS NULL AND r.planning_group = s.planning_group
            AND r.color_group = coalesce(s.color_group, r.color_group)
    ) AS recommended,
    COLUMNS('^w\d\d$')
FROM sums AS s
