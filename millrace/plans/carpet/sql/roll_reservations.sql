-- uses: stock_rows, order_rows, planned_products, serial_days
SELECT r.style, r.color, r.size, r.back, order_no, order_line, roll, balance_ft AS qty,
    planner_date AS promise_date
FROM stock_rows AS r
SEMI JOIN planned_products USING (style, color, size, back)
LEFT JOIN order_rows USING (order_no, order_line)
LEFT JOIN serial_days ON serial = promise_day
WHERE kind = 'FIN' AND status < 7 AND order_no <> 0
