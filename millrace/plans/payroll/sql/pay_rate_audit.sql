-- Rates are rounded on whole numbers, so that an exact half cent is seen as one.
-- uses: pay_rows
WITH lines AS (
    SELECT employee, company, check_date, period_end, abs(gross * 10000000)::HUGEINT AS n,
        nullif(abs(hours_worked * 10000)::HUGEINT, 0)
            * CASE pay_code WHEN 1 THEN 10 WHEN 102 THEN 20 ELSE 15 END AS d,
        (n // d + (2 * (n % d) > d OR 2 * (n % d) = d AND n // d % 2 = 1)::INT)::DECIMAL(17, 0)
            * 0.01 AS base
    FROM pay_rows WHERE pay_code IN (1, 100, 101, 102, 105)
)
SELECT employee, company, check_date, period_end,
    CASE count(DISTINCT base) WHEN 0 THEN 'none' WHEN 1 THEN 'single' ELSE 'Multiple Rates' END
        AS status,
    if(status = 'single', min(base), NULL)::DECIMAL(19, 4) AS paid_rate,
    (max(base) - min(base))::DECIMAL(19, 4) AS rate_difference
FROM lines GROUP BY employee, company, check_date, period_end
