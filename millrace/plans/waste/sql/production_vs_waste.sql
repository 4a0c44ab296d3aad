-- uses: yarn_record_rows, serial_days, yarn_master, cost_entries, waste_feed_load
WITH made AS (
    SELECT day, process, yarn_type, yarn_color, sum(lbs) AS lbs
    FROM yarn_record_rows JOIN serial_days ON serial = record_day
    WHERE kind = 'TXN' AND warehouse = 'R1' AND txn_type = 'P' AND process IN ('YHS', '012')
        AND day BETWEEN DATE '2025-08-03' AND DATE '2026-01-17'
    GROUP BY ALL
), standards AS (
    SELECT yarn_type, yarn_color, sum(cost)::DOUBLE AS cost_per_lb,
        sum(waste_cost)::DOUBLE AS waste_cost_per_lb
    FROM yarn_master JOIN cost_entries USING (rec_no) WHERE warehouse = 'R1' GROUP BY ALL
)
SELECT *, cost_per_lb * lbs AS total_cost, waste_cost_per_lb * lbs AS waste_cost,
    coalesce(waste_cost / nullif(cost_per_lb, 0), 0) AS earned_waste_lbs,
    lbs / nullif(sum(lbs) OVER (), 0) * (SELECT coalesce(sum(lbs), 0) FROM waste_feed_load)
        AS actual_waste_lbs,
    lbs / nullif(sum(lbs) OVER (), 0) * (SELECT coalesce(sum(lbs), 0) FROM waste_feed_load)
        * cost_per_lb AS actual_waste_cost
FROM made LEFT JOIN standards USING (yarn_type, yarn_color)
