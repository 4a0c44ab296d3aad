-- uses: establishment_lines, pay_rows
WITH people AS (
    SELECT min(trans_no) AS trans_no, sum(hours_paid) AS paid,
        count(DISTINCT check_date) + bool_or(check_date IS NULL)::INT AS paychecks
    FROM establishment_lines
    WHERE employee IN (SELECT employee FROM pay_rows WHERE on_roster = 'Y')
    GROUP BY employee, establishment
)
SELECT employee, establishment, job_code, sex, ethnicity_code,
    if(employment_status = 'Salary Exempt', 'Exempt', 'Non-exempt') AS status, wages, weeks,
    paychecks, if(job_name = 'Sales Workers', paychecks * 86.67, paid) AS hours,
    CASE WHEN wages BETWEEN 0 AND 19999 THEN 1 WHEN wages BETWEEN 20000 AND 39999 THEN 2
        WHEN wages BETWEEN 40000 AND 59999 THEN 3 WHEN wages BETWEEN 60000 AND 99999 THEN 4
        WHEN wages >= 100000 THEN 5 END AS pay_band
FROM people JOIN establishment_lines USING (trans_no)
