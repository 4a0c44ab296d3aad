-- uses: overtime_premium, pay_rows
WITH yearly AS (
    SELECT employee, company, round(sum(premium) * 1000000)::HUGEINT AS millionths,
        floor(avg(check_date - DATE '1970-01-01')) AS mean_day
    FROM overtime_premium GROUP BY ALL
), first_lines AS (
    FROM pay_rows QUALIFY trans_no = min(trans_no) OVER (PARTITION BY employee, company)
)
SELECT employee, company, name, company_tax_id, right(tax_id, 4) AS tax_id_last4,
    year(DATE '1970-01-01' + floor(avg(mean_day) OVER ())::INT)::INT AS tax_year,
    (round_even(millionths / 10000, 0)::DECIMAL(17, 0) * 0.01)::DECIMAL(19, 4) AS premium
FROM yearly JOIN first_lines USING (employee, company)
