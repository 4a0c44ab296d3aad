-- uses: production_assignments, roll_reservations, unassigned_lines
SELECT source, style, color, size, back, order_no, order_line, coalesce(qty, 0) AS qty,
    coalesce(uom, '') AS uom, coalesce(reserved, 0) AS reserved, coalesce(pending, 0) AS pending,
    promise_date, greatest(floor((promise_date - DATE '2026-01-18') / 7), 1)::INT AS weeks_out
FROM (
    SELECT 'Production Assignment' AS source, * FROM production_assignments
    UNION ALL BY NAME SELECT 'Roll Reserve' AS source, * FROM roll_reservations
    UNION ALL BY NAME SELECT 'Unassigned' AS source, * FROM unassigned_lines
)
