-- Mill orders, cleaned.
SELECT
    prod_order,
    trim(coalesce(COLUMNS(['kind', 'style', 'color', 'size', 'back', 'warehouse', 'complete',
        'machine']), ''), E' \t\r\n' || chr(160)),
    coalesce(COLUMNS(['qty', 'completed_qty', 'promise_day', 'seq', 'status', 'width_ft',
        'width_in']), 0)
FROM mill_orders
