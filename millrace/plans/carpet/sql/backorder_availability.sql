-- Tries every week for every line.
-- uses: outgoing_demand, exact_positions, open_production, exact_plan
WITH queues AS (
    SELECT order_no, order_line, style, color, size, back, promise_date, weeks_out,
        qty * if(uom = 'RL', roll_size, 1) AS feet,
        sum(feet) OVER (
            PARTITION BY style, color, size, back
            ORDER BY promise_date NULLS FIRST, order_no, order_line
        ) AS queued
    FROM outgoing_demand JOIN exact_positions USING (style, color, size, back)
    WHERE source = 'Unassigned' AND feet > 0
), arrivals AS (
    SELECT style, color, size, back, 0 AS due, stock - reserved - assigned AS firm, 0 AS planned
    FROM exact_positions
    UNION ALL SELECT style, color, size, back, weeks_out, qty, 0 FROM open_production
    UNION ALL SELECT style, color, size, back, week, 0, order_lf FROM exact_plan
), supplies AS (
    SELECT style, color, size, back, week::INT AS week, sum(firm) AS firm, sum(planned) AS planned
    FROM arrivals JOIN range(21) AS t(week) ON due <= week GROUP BY ALL
), served AS (
    SELECT order_no, order_line, style, color, size, back, promise_date, weeks_out,
        feet::DOUBLE AS feet, queued::DOUBLE AS queued_ft,
        min(week) FILTER (firm + planned >= queued) AS ready_week,
        min(week) FILTER (firm >= queued) AS firm_week
    FROM queues JOIN supplies USING (style, color, size, back) GROUP BY ALL
)
SELECT *, if(ready_week IS NULL, NULL, greatest(ready_week - weeks_out, 0)) AS weeks_late
FROM served
