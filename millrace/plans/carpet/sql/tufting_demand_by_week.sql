-- uses: tufting_demand
SELECT yarn_type, yarn_color, coalesce(COLUMNS('^w\d\d$'), 0)
FROM (
    SELECT yarn_type, yarn_color, lbs, printf('w%02d',
        least(greatest(floor((due - DATE '2026-01-18') / 7) + 1, 1), 20)::INT) AS week
    FROM tufting_demand
)
PIVOT (sum(lbs) FOR week IN (w01, w02, w03, w04, w05, w06, w07, w08, w09, w10,
    w11, w12, w13, w14, w15, w16, w17, w18, w19, w20))
