-- uses: external_order_rows, product_master
WITH weeks AS (
    SELECT style, color, size, back, printf('w%02d', (day - DATE '2025-07-27') // 7 + 1) AS week,
        greatest(sum(net_sy), 0) AS sy
    FROM external_order_rows JOIN product_master USING (style, color, size, back)
    WHERE day BETWEEN DATE '2025-07-27' AND DATE '2026-01-24' AND running_line = 'Y'
        AND dye_type IN ('SOLUTION DYED NYLON', 'SOLUTION DYED POLY')
        AND product_type IN ('RESIDENTIAL', 'DESIGNER', 'BUILDER')
    GROUP BY ALL
)
SELECT style, color, size, back, coalesce(COLUMNS('^w\d\d$'), 0), total
FROM (SELECT *, sum(sy) OVER (PARTITION BY style, color, size, back) AS total FROM weeks)
PIVOT (sum(sy) FOR week IN (w01, w02, w03, w04, w05, w06, w07, w08, w09, w10, w11, w12, w13,
    w14, w15, w16, w17, w18, w19, w20, w21, w22, w23, w24, w25, w26))
