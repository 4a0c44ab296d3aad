-- uses: exact_yarn_demand, yarn_rates
SELECT yarn_type, yarn_color, week, twelfths / 12 AS lbs, coalesce(lbs_per_week, 0) AS lbs_per_week
FROM exact_yarn_demand LEFT JOIN yarn_rates USING (yarn_type, yarn_color)
