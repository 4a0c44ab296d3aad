-- uses: exact_blend_demand
SELECT yarn_type, yarn_color, week, twelfths / 12 AS lbs FROM exact_blend_demand
