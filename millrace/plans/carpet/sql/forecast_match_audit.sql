-- uses: forecast_rows, product_master
WITH listed AS (
    SELECT style, color, size, back, count(*) AS n, min(row_no) AS first_row_no
    FROM forecast_rows GROUP BY ALL
)
SELECT style, color, size, back,
    CASE WHEN rec_no IS NULL THEN 'unknown' WHEN planning_group = '' THEN 'not planned'
        WHEN n IS NULL THEN 'no forecast' ELSE 'matched' END AS status,
    coalesce(n, 0) AS forecast_rows, first_row_no
FROM listed FULL JOIN product_master USING (style, color, size, back)
WHERE n IS NOT NULL OR planning_group <> ''
