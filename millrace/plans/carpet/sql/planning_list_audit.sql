-- uses: planned_products, product_rows, product_specs, yarn_recipes, yarn_master, forecast_load
WITH used AS (FROM yarn_recipes WHERE oz_per_sy > 0), faults AS (
    SELECT p.rec_no, 'conflicting group' AS problem, '' AS yarn_type, '' AS yarn_color
    FROM planned_products AS p JOIN product_rows AS other USING (style, color, size, back)
    WHERE other.planning_group <> ''
        AND (other.planning_group <> p.planning_group OR other.color_group <> p.color_group)
    UNION SELECT rec_no, 'no source', '', ''
    FROM planned_products ANTI JOIN product_specs USING (style, color, size, back)
    UNION SELECT rec_no, 'no roll size', '', ''
    FROM planned_products JOIN product_specs AS s USING (style, color, size, back)
    WHERE NOT s.roll_size > 0
    UNION SELECT rec_no, 'no face weight', '', ''
    FROM planned_products JOIN product_specs AS s USING (style, color, size, back)
    WHERE NOT s.face_wt > 0
    UNION SELECT rec_no, 'no recipe', '', ''
    FROM planned_products ANTI JOIN used USING (style, color, size)
    UNION SELECT rec_no, 'unlisted yarn', yarn_type, yarn_color
    FROM planned_products JOIN used USING (style, color, size)
    ANTI JOIN (FROM yarn_master WHERE planning_group <> '') USING (yarn_type, yarn_color)
)
SELECT planning_group, color_group, style, color, size, back, problem, yarn_type, yarn_color,
    coalesce(feet, 0)::DOUBLE AS forecast_lf
FROM faults JOIN planned_products USING (rec_no)
LEFT JOIN (SELECT style, color, size, back, sum(lf) AS feet FROM forecast_load GROUP BY ALL)
    USING (style, color, size, back)
