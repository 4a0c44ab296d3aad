-- uses: production_vs_waste, waste_feed_load
WITH cells AS (
    SELECT entered_at::DATE + (6 - dayofweek(entered_at))::INT AS week_end, category,
        coalesce(sum(lbs), 0) AS wasted
    FROM waste_feed_load GROUP BY ALL
), made AS (
    SELECT day + (6 - dayofweek(day))::INT AS week_end, sum(lbs) AS lbs, sum(total_cost) AS cost,
        sum(waste_cost) AS allowed
    FROM production_vs_waste GROUP BY ALL
), weeks AS (
    SELECT week_end, coalesce(COLUMNS(['lbs', 'cost', 'allowed', 'wasted']), 0)::DOUBLE
    FROM (SELECT DATE '2025-08-09' + 7 * n::INT AS week_end FROM range(24) AS t(n))
    LEFT JOIN made USING (week_end)
    LEFT JOIN (SELECT week_end, sum(wasted) AS wasted FROM cells GROUP BY ALL) USING (week_end)
)
SELECT week_end,
    unnest(['Total Lbs Produced', 'Total Std Cost', 'Std Waste Cost', 'Std Cost/Lb',
        'Std Waste Cost/Lb', 'Actual Waste Cost', 'Actual Waste Cost/Lb']) AS item,
    unnest([lbs, cost, allowed, cost / nullif(lbs, 0), allowed / nullif(lbs, 0),
        wasted * cost / nullif(lbs, 0), wasted * cost / nullif(lbs * lbs, 0)]) AS value
FROM weeks
UNION ALL
SELECT week_end, category, cells.wasted * cost / nullif(lbs, 0)
FROM cells JOIN weeks USING (week_end)
