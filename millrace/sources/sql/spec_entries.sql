-- The specifications of each product record.
SELECT
    rec_no, position, face_wt,
    trim(coalesce(COLUMNS(['process', 'master', 'approved', 'active', 'machine', 'epn']), ''),
        E' \t\r\n' || chr(160))
FROM (
    SELECT rec_no, generate_subscripts(entries, 1)::INT AS position,
        unnest(entries, recursive := true)
    FROM (SELECT *, list_filter(specs, lambda e: e IS NOT NULL) AS entries FROM products)
)
