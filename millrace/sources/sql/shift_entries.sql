-- The shifts of each machine record.
SELECT
    rec_no, position,
    coalesce(COLUMNS(['shift', 'start_sec', 'end_sec', 'hours']), 0)
FROM (
    SELECT rec_no, generate_subscripts(entries, 1)::INT AS position,
        unnest(entries, recursive := true)
    FROM (SELECT *, list_filter(shifts, lambda e: e IS NOT NULL) AS entries FROM machines)
)
