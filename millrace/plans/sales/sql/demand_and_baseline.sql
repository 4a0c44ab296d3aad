-- The columns of the demand forecast that do not depend on the model.
-- uses: external_order_rows, horizon
WITH demand AS (
    SELECT style, floor((day - DATE '2025-08-31') / 7)::INT + 1 AS week,
        greatest(sum(net_sy), 0) AS sy
    FROM external_order_rows GROUP BY ALL
), styles AS (
    SELECT style, sum(if(week > -26, sy, 0)) / 26 AS baseline_sy
    FROM demand WHERE week < 1 GROUP BY ALL
)
SELECT style, week, coalesce(sy, 0) AS actual_sy, baseline_sy
FROM (FROM styles, horizon) LEFT JOIN demand USING (style, week)
