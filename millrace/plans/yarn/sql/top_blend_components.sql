-- uses: exact_blend_demand
SELECT row_number() OVER (ORDER BY sum(twelfths) DESC, yarn_type, yarn_color)::INT AS rank,
    yarn_type, yarn_color, sum(twelfths) / 12 AS total_lbs
FROM exact_blend_demand GROUP BY yarn_type, yarn_color QUALIFY rank <= 10
