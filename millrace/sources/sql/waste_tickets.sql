-- The waste tickets of each mill order.
SELECT
    prod_order, position,
    trim(coalesce(COLUMNS(['category']), ''), E' \t\r\n' || chr(160)),
    coalesce(COLUMNS(['lbs']), 0)
FROM (
    SELECT prod_order, generate_subscripts(entries, 1)::INT AS position,
        unnest(entries, recursive := true)
    FROM (SELECT *, list_filter(waste, lambda e: e IS NOT NULL) AS entries FROM mill_orders)
)
