-- uses: external_order_rows
SELECT style, window_start, window_start + 181 AS window_end, count(*) AS lines,
    sum(net_sy) AS net_sy
FROM (
    SELECT *, day - (dayofweek(day) + 7 * n)::INT AS window_start
    FROM external_order_rows, range(26) AS t(n)
)
GROUP BY ALL
