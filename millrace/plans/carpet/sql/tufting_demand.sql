-- uses: open_production, exact_plan, yarn_recipes, product_specs
WITH orders AS (
    SELECT prod_order::VARCHAR AS order_ref, promise_date AS due, made_style AS style,
        made_color AS color, made_size AS size, qty AS feet
    FROM open_production
    UNION ALL
    SELECT 'Projected', DATE '2026-01-18' + 7 * (week - 1), style, color, size, order_lf
    FROM exact_plan
), first_entries AS (
    FROM yarn_recipes
    QUALIFY position = min(position) OVER (PARTITION BY style, color, size, yarn_id, yarn_type)
), dye_types AS (
    SELECT style, color, size, arg_min(dye_type, back) AS dye_type FROM product_specs GROUP BY ALL
)
SELECT order_ref, due, style, color, size, yarn_type, yarn_color, feet::DOUBLE AS feet,
    feet * oz_per_sy / 12 AS lbs, dye_type
FROM orders JOIN first_entries USING (style, color, size)
LEFT JOIN dye_types USING (style, color, size)
WHERE feet > 0
