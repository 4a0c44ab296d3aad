-- The recipe of each product record.
SELECT
    rec_no, position,
    trim(coalesce(COLUMNS(['beam', 'yarn_id', 'yarn_type', 'yarn_color']), ''),
        E' \t\r\n' || chr(160)),
    coalesce(COLUMNS(['seq', 'alternate', 'oz_per_sy']), 0)
FROM (
    SELECT rec_no, generate_subscripts(entries, 1)::INT AS position,
        unnest(entries, recursive := true)
    FROM (SELECT *, list_filter(recipe, lambda e: e IS NOT NULL) AS entries FROM products)
)
