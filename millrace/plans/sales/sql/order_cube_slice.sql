-- uses: external_order_rows, product_master
SELECT bit_count(grouping(product_type, dye_type, year, week))::INT AS level, product_type,
    dye_type,
    year, week, sum(sy) AS net_sy, count(*) AS lines, count(DISTINCT order_no) AS orders,
    net_sy / orders AS sy_per_order
FROM (
    SELECT product_type, dye_type, order_no, net_sy AS sy, year(day)::INT AS year,
        ((dayofyear(day) - 1 + dayofweek(make_date(year(day), 1, 1))) // 7 + 1)::INT AS week
    FROM external_order_rows JOIN product_master USING (style, color, size, back)
)
GROUP BY ROLLUP (product_type, dye_type, year, week) HAVING lines > 0
