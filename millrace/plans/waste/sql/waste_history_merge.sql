-- uses: waste_list
WITH cells AS (
    SELECT entered_at::DATE + (6 - dayofweek(entered_at))::INT AS week_end, category,
        coalesce(sum(lbs), 0) AS lbs, bool_or(modified < TIMESTAMP '2025-12-01') AS early,
        bool_or(modified >= TIMESTAMP '2025-12-01') AS late
    FROM waste_list WHERE entered_at::DATE BETWEEN DATE '2025-08-03' AND DATE '2026-01-17'
    GROUP BY ALL
)
SELECT week_end, category, lbs, if(late, if(early, 'updated', 'inserted'), 'kept') AS action,
    NOT bool_or(early) OVER (PARTITION BY category) AS new_category
FROM cells
