-- uses: waste_list
SELECT entered_at::DATE - dayofweek(entered_at)::INT AS week_start, machine_type, reason_category,
    count(*) AS entries, coalesce(sum(lbs), 0) AS lbs
FROM waste_list GROUP BY ALL
