-- The components of each yarn record.
SELECT
    rec_no, position, pct,
    trim(coalesce(COLUMNS(['yarn_type', 'yarn_color']), ''), E' \t\r\n' || chr(160)),
    coalesce(COLUMNS(['beam']), 0)
FROM (
    SELECT rec_no, generate_subscripts(entries, 1)::INT AS position,
        unnest(entries, recursive := true)
    FROM (SELECT *, list_filter(blend, lambda e: e IS NOT NULL) AS entries FROM yarns)
)
