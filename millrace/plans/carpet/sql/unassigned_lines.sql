-- uses: order_rows, assignment_entries, planned_products, serial_days
SELECT style, color, size, back, order_no, order_line, qty, uom, planner_date AS promise_date
FROM order_rows
SEMI JOIN planned_products USING (style, color, size, back)
ANTI JOIN assignment_entries USING (order_no, order_line)
LEFT JOIN serial_days ON serial = promise_day
WHERE cancel_code = 0 AND closed_day = 0 AND assigned_qty = 0 AND assigned_day = 0
