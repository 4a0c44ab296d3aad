-- uses: serial_days
WITH cleaned AS (
    SELECT DISTINCT measure_no, day AS measure_date,
        trim(coalesce(COLUMNS(['roll', 'greige_roll', 'process', 'user_code', 'warehouse',
            'style']), ''), E' \t\r\n' || chr(160)),
        coalesce(COLUMNS('^(before|after)_'), 0)::BIGINT
    FROM roll_measurements JOIN serial_days ON serial = measure_day
    WHERE day >= DATE '2025-08-03'
), sized AS (
    SELECT measure_no, measure_date, roll, greige_roll, process, user_code, warehouse, style,
        12 * before_length_ft + before_length_in AS before_length,
        12 * before_width_ft + before_width_in AS before_width,
        12 * after_length_ft + after_length_in AS after_length,
        12 * after_width_ft + after_width_in AS after_width,
        before_length > 0 AND before_width > 0 AND after_length > 0 AND after_width > 0 AS complete,
        if(complete, before_length::HUGEINT * before_width / 1296, NULL) AS before_sy,
        if(complete, after_length::HUGEINT * after_width / 1296, NULL) AS after_sy,
        if(complete, 1 - after_length / before_length, NULL) AS length_shrink,
        if(complete, 1 - after_width / before_width, NULL) AS width_shrink,
        1 - after_sy / before_sy AS area_shrink
    FROM cleaned
)
SELECT *, if(complete, median(area_shrink) OVER (PARTITION BY style, process), NULL) AS usual_shrink
FROM sized
