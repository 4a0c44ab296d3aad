-- Yarn demand in twelfths of a pound, which are decimals.
-- uses: exact_plan, open_order_feet, yarn_recipes
SELECT yarn_type, yarn_color, week, sum(feet * oz_per_sy) * 1.03 AS twelfths
FROM (FROM open_order_feet UNION ALL SELECT style, color, size, week, order_lf FROM exact_plan)
JOIN yarn_recipes USING (style, color, size)
GROUP BY ALL HAVING twelfths > 0
