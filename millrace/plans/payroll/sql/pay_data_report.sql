-- uses: employee_pay
SELECT establishment, job_code, sex, ethnicity_code, pay_band, status, count(*) AS employees,
    sum(weeks)::BIGINT AS weeks, sum(hours) AS hours,
        sum(wages) / nullif(sum(hours), 0) AS mean_rate,
    median(wages / nullif(hours, 0)) AS median_rate,
    if(establishment = 'Remote CA', employees, 0) AS remote,
    if(establishment = 'Remote CA', NULL, employees) AS not_remote,
    sum(count(*)) OVER (PARTITION BY establishment)::BIGINT AS establishment_total
FROM employee_pay GROUP BY establishment, job_code, sex, ethnicity_code, pay_band, status
