-- uses: policy_rolls
SELECT planning_group, color_group, style, color, size, back, triggered, rolls,
    recommended_lf::DOUBLE AS recommended_lf, recommended_lf * face_wt / 12 AS recommended_lbs,
    if(avg_lf = 0, 0, (position_lf + recommended_lf) / avg_lf) AS updated_cover
FROM policy_rolls WHERE policy = 'current'
