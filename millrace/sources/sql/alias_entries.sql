-- The aliases of each product record.
SELECT
    rec_no, position,
    trim(coalesce(COLUMNS(['style', 'color', 'size']), ''), E' \t\r\n' || chr(160))
FROM (
    SELECT rec_no, generate_subscripts(entries, 1)::INT AS position,
        unnest(entries, recursive := true)
    FROM (SELECT *, list_filter(aliases, lambda e: e IS NOT NULL) AS entries FROM products)
)
