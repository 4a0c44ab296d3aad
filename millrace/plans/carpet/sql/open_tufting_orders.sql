-- uses: mill_order_rows, planned_products, serial_days
SELECT prod_order, style, color, size, back, qty, completed_qty, day AS promise_date
FROM mill_order_rows
SEMI JOIN planned_products USING (style, size)
LEFT JOIN serial_days ON serial = promise_day
WHERE kind = 'TFT' AND status = 0
