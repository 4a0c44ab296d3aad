-- uses: usable_greige_rolls, watched_styles
SELECT style, round(sum(area) / 1296)::BIGINT AS sy, count(*) AS rolls
FROM usable_greige_rolls SEMI JOIN watched_styles USING (style)
WHERE warehouse IN ('39', '59') AND quality NOT IN (5, 7) GROUP BY style
