-- Blend demand in twelfths of a pound.
-- uses: exact_yarn_demand, yarn_master, blend_entries
SELECT e.yarn_type, e.yarn_color, week, sum(twelfths * coalesce(pct, 0) * 0.01) AS twelfths
FROM yarn_master AS blend
JOIN exact_yarn_demand USING (yarn_type, yarn_color)
JOIN blend_entries AS e USING (rec_no)
JOIN yarn_master AS part ON part.yarn_type = e.yarn_type AND part.yarn_color = e.yarn_color
WHERE blend.planning_group <> '' AND part.planning_group <> ''
GROUP BY ALL
