-- uses: open_yarn_work, yarn_master
SELECT planning_group,
    row_number() OVER (PARTITION BY planning_group
        ORDER BY color_group NULLS LAST, yarn_type NULLS LAST, yarn_color) AS sort_no,
    CASE WHEN color_group IS NULL THEN 'planning_group' WHEN yarn_type IS NULL THEN 'color_group'
        ELSE 'yarn' END AS level,
    color_group, yarn_type, yarn_color, supplier,
    coalesce(sum(COLUMNS(['scheduled', 'produced', 'remaining'])), 0), count(lot) AS open_lines
FROM (FROM yarn_master WHERE planning_group <> '')
LEFT JOIN open_yarn_work USING (yarn_type, yarn_color)
GROUP BY GROUPING SETS ((planning_group), (planning_group, color_group),
    (planning_group, color_group, yarn_type, yarn_color, supplier))
