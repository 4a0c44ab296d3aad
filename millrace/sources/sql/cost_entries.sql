-- The cost elements of each yarn record.
SELECT
    rec_no, position,
    trim(coalesce(COLUMNS(['warehouse']), ''), E' \t\r\n' || chr(160)),
    coalesce(COLUMNS(['cost', 'waste_cost']), 0)
FROM (
    SELECT rec_no, generate_subscripts(entries, 1)::INT AS position,
        unnest(entries, recursive := true)
    FROM (SELECT *, list_filter(costs, lambda e: e IS NOT NULL) AS entries FROM yarns)
)
