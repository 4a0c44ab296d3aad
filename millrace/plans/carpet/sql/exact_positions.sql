-- The inventory position with every length as a decimal.
-- uses: product_specs, available_rolls, unassigned_lines, production_assignments
-- uses: open_production, forecast_load
WITH rolls AS (
    SELECT style, color, size, back, sum(balance_ft) AS stock, max(balance_ft) AS max_roll
    FROM available_rolls GROUP BY ALL
), owed AS (
    SELECT style, color, size, back, sum(qty * if(uom = 'RL', roll_size, 1)) AS backorder,
        max(qty * if(uom = 'RL', roll_size, 1)) AS max_backorder
    FROM unassigned_lines JOIN product_specs USING (style, color, size, back) GROUP BY ALL
), promised AS (
    SELECT style, color, size, back, sum(pending) AS assigned, sum(reserved) AS reserved
    FROM production_assignments GROUP BY ALL
), due AS (
    SELECT style, color, size, back, sum(qty) AS on_order
    FROM open_production WHERE weeks_out <= 20 GROUP BY ALL
), forecast AS (
    SELECT style, color, size, back, sum(sy) * 0.75 * 0.05 AS avg_lf FROM forecast_load GROUP BY ALL
), joined AS (
    SELECT p.*, coalesce(COLUMNS(['stock', 'max_roll', 'backorder', 'max_backorder', 'assigned',
        'reserved', 'on_order', 'avg_lf']), 0)
    FROM product_specs AS p
    LEFT JOIN rolls USING (style, color, size, back)
    LEFT JOIN owed USING (style, color, size, back)
    LEFT JOIN promised USING (style, color, size, back)
    LEFT JOIN due USING (style, color, size, back)
    LEFT JOIN forecast USING (style, color, size, back)
)
SELECT *, stock + on_order - backorder - reserved - assigned AS position_lf FROM joined
