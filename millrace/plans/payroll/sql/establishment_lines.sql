-- uses: pay_rows
SELECT * REPLACE (least(weeks, 53) AS weeks),
    if(unit IN (60, 22) AND job_code <> 4, 'Plant ' || unit, 'Remote CA') AS establishment
FROM pay_rows WHERE unit IN (60, 22) AND job_code <> 4 OR state = 'CA'
