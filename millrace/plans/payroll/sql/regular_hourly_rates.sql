-- All the rates whose quantiles are estimated, in order.
-- uses: pay_rows
SELECT job_code, sex, list_sort(list(gross / hours_worked)) AS rates
FROM pay_rows WHERE pay_code = 1 AND hours_worked > 0 AND gross > 0 GROUP BY ALL
