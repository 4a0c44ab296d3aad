-- uses: exact_positions, yarn_recipes
SELECT yarn_type, yarn_color, sum(avg_lf * oz_per_sy) / 12 * 1.03 AS lbs_per_week
FROM exact_positions JOIN yarn_recipes USING (style, color, size) GROUP BY ALL
