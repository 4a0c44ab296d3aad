-- uses: policy_rolls, open_order_feet, yarn_recipes, yarn_rates
WITH orders AS (
    FROM open_order_feet
    UNION ALL
    SELECT style, color, size, least(greatest(
        (position_lf * 100000000)::HUGEINT // (avg_lf * 100000000)::HUGEINT, 1), 20)::INT,
        recommended_lf
    FROM policy_rolls WHERE policy = 'current' AND rolls > 0
)
SELECT yarn_type, yarn_color, week, sum(feet * oz_per_sy) / 12 * 1.03 AS lbs,
    coalesce(max(lbs_per_week), 0) AS lbs_per_week
FROM orders JOIN yarn_recipes USING (style, color, size)
LEFT JOIN yarn_rates USING (yarn_type, yarn_color)
GROUP BY yarn_type, yarn_color, week HAVING lbs > 0
