-- The process specs of each yarn record.
SELECT
    rec_no, position, twist, winder_speed, bar_pressure, belt_speed, temperature, dew_point,
    coalesce(COLUMNS(['file_no']), 0)
FROM (
    SELECT rec_no, generate_subscripts(entries, 1)::INT AS position,
        unnest(entries, recursive := true)
    FROM (SELECT *, list_filter(process_specs, lambda e: e IS NOT NULL) AS entries FROM yarns)
)
