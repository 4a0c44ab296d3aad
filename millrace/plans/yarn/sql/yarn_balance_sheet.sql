-- uses: yarn_balance, yarn_report
WITH arriving AS (
    FROM (
        SELECT yarn_type, yarn_color, supplier, fin_lbs, wip_lbs, arrivals,
            printf('a%02d', week) AS week
        FROM yarn_balance
    )
    PIVOT (sum(arrivals) FOR week IN (a01, a02, a03, a04, a05, a06, a07, a08, a09, a10,
        a11, a12, a13, a14, a15, a16, a17, a18, a19, a20))
)
SELECT planning_group, color_group, yarn_type, yarn_color, supplier, sku_count, lbs_per_week,
    fin_lbs, wip_lbs, inventory, pending, demand, COLUMNS('^a(\d\d)$') AS 'arrivals_w\1',
    COLUMNS('^w\d\d$')
FROM yarn_report JOIN arriving USING (yarn_type, yarn_color)
