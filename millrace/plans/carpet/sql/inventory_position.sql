-- uses: exact_positions
SELECT planning_group, color_group, style, color, size, back, roll_size, face_wt, stock, max_roll,
    backorder::DOUBLE AS backorder, max_backorder::DOUBLE AS max_backorder, assigned, reserved,
    on_order, avg_lf::DOUBLE AS avg_lf, avg_lf * face_wt / 12 AS avg_lbs,
    position_lf::DOUBLE AS position_lf, position_lf * face_wt / 12 AS position_lbs,
    if(avg_lf = 0, 0, position_lf / avg_lf) AS cover
FROM exact_positions
