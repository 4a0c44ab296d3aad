-- uses: forecast_rows, planned_products, horizon
WITH cells AS (
    SELECT *, replace(trim(cells[week], E' \t\r\n' || chr(160)), ',', '') AS cell
    FROM forecast_rows, horizon
)
SELECT planning_group, color_group, style, color, size, back, week,
    sum(if(regexp_full_match(cell, '[+-]?[0-9]{1,15}(\.[0-9]+)?'), cell, '0')::DECIMAL(19, 4))
        AS sy,
    sy * 9 / 12 AS lf
FROM cells JOIN planned_products USING (style, color, size, back)
GROUP BY planning_group, color_group, style, color, size, back, week
