-- uses: pay_rows
SELECT employee, name, salary, periods, pay_code, description,
    first(rate ORDER BY trans_no) FILTER (rate IS NOT NULL) / 100 AS rate,
    sum(amount) AS contribution, sum(gross) AS gross,
    count(DISTINCT check_date) + bool_or(check_date IS NULL)::INT AS checks
FROM pay_rows WHERE pay_code BETWEEN 7000 AND 7999 GROUP BY ALL
