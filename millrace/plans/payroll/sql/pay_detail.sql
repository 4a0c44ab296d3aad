-- uses: establishment_lines
SELECT trans_no, employee, establishment, check_date, hours_paid, weeks,
    if(pay_freq = 'W' AND bool_or(check_date = DATE '2025-12-19') OVER person
        OR pay_freq = 'S' AND bool_or(check_date = DATE '2025-12-15') OVER person, 'Y', 'N')
        AS on_snapshot
FROM establishment_lines WINDOW person AS (PARTITION BY employee)
