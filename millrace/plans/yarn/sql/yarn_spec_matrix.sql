-- uses: yarn_master, process_spec_entries, blend_entries
WITH specs AS (
    SELECT DISTINCT rec_no, yarn_type, yarn_color, file_no, twist, winder_speed, bar_pressure,
        belt_speed, temperature, dew_point
    FROM yarn_master JOIN process_spec_entries USING (rec_no)
), beams AS (
    SELECT rec_no, beam, yarn_type AS component_type, yarn_color AS component_color, pct
    FROM blend_entries SEMI JOIN specs USING (rec_no) WHERE beam BETWEEN 1 AND 99
    QUALIFY position = min(position) OVER (PARTITION BY rec_no, beam)
), numbers AS (
    SELECT unnest(generate_series(1, coalesce(max(beam), 1)))::INT AS beam FROM beams
)
SELECT * EXCLUDE (rec_no) FROM (FROM specs, numbers) LEFT JOIN beams USING (rec_no, beam)
