-- uses: flow_rows
SELECT flow, style, color, size, back, coalesce(COLUMNS('^w\d\d$'), 0)
FROM (SELECT * REPLACE (printf('w%02d', week) AS week) FROM flow_rows)
PIVOT (sum(qty) FOR week IN (w01, w02, w03, w04, w05, w06, w07, w08, w09, w10,
    w11, w12, w13, w14, w15, w16, w17, w18, w19, w20))
