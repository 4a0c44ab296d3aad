-- Weeks are rounded on whole numbers, so that an exact half is seen as one.
-- uses: greige_styles, watched_styles, greige_stock, greige_usage
WITH figures AS (
    SELECT * REPLACE (coalesce(usage, 0) AS usage),
        ((grade1_sy - 1.333 * backorder) * 1000000000)::HUGEINT AS n,
        nullif(usage, 0)::HUGEINT * 10000000 AS d
    FROM greige_styles JOIN watched_styles USING (style) JOIN greige_stock USING (style)
    LEFT JOIN greige_usage USING (style)
), rounded AS (
    SELECT *, abs(n) // abs(d) AS q, 2 * (abs(n) % abs(d)) AS r,
        sign(n) * sign(d) * (q + (r > abs(d) OR r = abs(d) AND q % 2 = 1)::INT) / 100 AS weeks
    FROM figures
)
SELECT style, plant, row_number() OVER (ORDER BY weeks NULLS LAST, style, plant) AS sort_no,
    style_name, machine, notes, backorder, grade1_sy, grade1_rolls, grade7_sy, other_sy, planned_sy,
    usage, weeks
FROM rounded
