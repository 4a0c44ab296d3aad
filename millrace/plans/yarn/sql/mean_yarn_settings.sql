-- The points that the yarn clusters are formed from, before they are standardized.
-- uses: yarn_master, process_spec_entries
SELECT yarn_type, yarn_color, count(*) AS specs,
    avg(COLUMNS(['twist', 'winder_speed', 'bar_pressure', 'belt_speed', 'temperature',
        'dew_point']))
FROM yarn_master JOIN process_spec_entries USING (rec_no)
WHERE twist + winder_speed + bar_pressure + belt_speed + temperature + dew_point IS NOT NULL
GROUP BY yarn_type, yarn_color
