-- uses: yarn_record_rows
SELECT order_no, yarn_type, yarn_color, lot, lbs AS scheduled, done_lbs AS used,
    issued_lbs AS issued, returned_lbs AS returned,
    if(b < 0, b, greatest(b - returned_lbs, 0)) AS adjustment
FROM (SELECT *, issued_lbs - greatest(lbs, done_lbs) AS b FROM yarn_record_rows)
WHERE kind = 'ISSUE' AND status = 0 AND warehouse = 'E1'
