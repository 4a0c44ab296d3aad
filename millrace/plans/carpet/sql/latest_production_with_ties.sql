-- uses: mill_order_rows, planned_products, serial_days
SELECT prod_order, style, color, size, back, seq, qty, day AS promise_date
FROM mill_order_rows
SEMI JOIN planned_products USING (style, color, size, back)
LEFT JOIN serial_days ON serial = promise_day
WHERE kind = 'PRD'
QUALIFY seq = max(seq) OVER (PARTITION BY style, color, size, back) AND complete <> 'Y'
