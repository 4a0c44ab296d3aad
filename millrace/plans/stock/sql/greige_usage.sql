-- uses: watched_styles, product_master, alias_entries, invoice_rows, serial_days
WITH mappings AS (
    SELECT style, '' AS color, style AS watched FROM watched_styles
    UNION
    SELECT p.style, p.color, a.style
    FROM product_master AS p JOIN alias_entries AS a USING (rec_no)
    WHERE a.style IN (SELECT style FROM watched_styles)
), sales AS (
    SELECT style, coalesce(sy, 0) AS sy,
        if(EXISTS (FROM mappings AS m WHERE m.style = i.style AND m.color = i.color), color, '')
            AS color
    FROM invoice_rows AS i JOIN serial_days ON serial = invoice_day
    WHERE doc_type = 'I' AND price > 0 AND in_house <> 'Y'
        AND warehouse IN ('59', '06', 'BC', '03', '01', '80')
        AND day BETWEEN DATE '2025-10-20' AND DATE '2026-01-19'
)
SELECT watched AS style, round(sum(sy) / 13)::BIGINT AS usage
FROM sales JOIN mappings USING (style, color) GROUP BY watched
