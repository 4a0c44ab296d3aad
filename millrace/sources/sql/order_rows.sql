-- Order lines, cleaned.
SELECT
    order_no, order_line,
    trim(coalesce(COLUMNS(['style', 'color', 'size', 'back', 'order_class', 'uom', 'warehouse',
        'complete']), ''), E' \t\r\n' || chr(160)),
    coalesce(COLUMNS(['entry_day', 'net_sy', 'qty', 'shipped_qty', 'promise_day', 'cancel_code',
        'closed_day', 'assigned_qty', 'assigned_day']), 0)
FROM order_lines
