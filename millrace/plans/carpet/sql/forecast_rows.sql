-- The forecast sheet with clean codes, and its cells as a list.
SELECT row_no,
    regexp_replace(
        trim(coalesce(COLUMNS(['style', 'color', 'size', 'back']), ''), E' \t\r\n' || chr(160)),
        '\.0$', ''),
    list_value(*COLUMNS('^fc_w')) AS cells
FROM forecasts
