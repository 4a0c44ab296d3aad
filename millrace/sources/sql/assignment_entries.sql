-- The production assignments of each order line.
SELECT
    order_no, order_line, position,
    trim(coalesce(COLUMNS(['flag']), ''), E' \t\r\n' || chr(160)),
    coalesce(COLUMNS(['prod_order', 'qty', 'promise_day']), 0)
FROM (
    SELECT order_no, order_line, generate_subscripts(entries, 1)::INT AS position,
        unnest(entries, recursive := true)
    FROM (SELECT *, list_filter(assignments, lambda e: e IS NOT NULL) AS entries FROM order_lines)
)
