-- Every row of the yarn master, cleaned.
SELECT
    rec_no,
    trim(coalesce(COLUMNS(['yarn_type', 'yarn_color', 'planning_group', 'color_group', 'supplier']),
        ''), E' \t\r\n' || chr(160))
FROM yarns
