-- uses: employee_pay
WITH jobs AS (
    SELECT coalesce(job_code, 0) AS job_code,
        arg_min(coalesce(job_category, 0), rec_no) AS job_category
    FROM job_categories GROUP BY 1
), demographics AS (
    SELECT sex, ethnicity_code, arg_min(demo_code, rec_no) AS demo_code
    FROM (
        SELECT rec_no, coalesce(ethnicity_code, 0) AS ethnicity_code,
            trim(coalesce(COLUMNS(['sex', 'demo_code']), ''), E' \t\r\n' || chr(160))
        FROM demographic_codes
    ) GROUP BY ALL
), sites AS (
    FROM (
        SELECT rec_no, coalesce(industry_code, 0) AS industry_code,
            trim(coalesce(COLUMNS(['establishment', 'address_1', 'address_2', 'city', 'state',
                'zip', 'activity']), ''), E' \t\r\n' || chr(160))
        FROM establishments
    ) QUALIFY rec_no = min(rec_no) OVER (PARTITION BY establishment)
), figures AS (
    -- Rates are in ten-thousandths here, so that an exact half is an exact double.
    SELECT establishment, job_category, demo_code, pay_band, status, count(*) AS employees,
        sum(weeks)::BIGINT AS weeks, sum(hours)::DOUBLE AS exact_hours,
        round(10000 * sum(wages) / nullif(sum(hours), 0), 6) AS exact_mean,
        round(10000 * median(wages / nullif(hours, 0)), 6) AS exact_median
    FROM employee_pay LEFT JOIN jobs USING (job_code)
    LEFT JOIN demographics USING (sex, ethnicity_code)
    GROUP BY ALL
)
SELECT establishment, address_1, address_2, city, state, zip, industry_code, activity,
    'No' AS headquarters, 'Yes' AS filed_last_year,
    sum(employees) OVER (PARTITION BY establishment)::BIGINT AS establishment_total,
    job_category, demo_code, pay_band, status, 'Full-time' AS employment_type, employees,
    round_even(exact_hours, 0)::BIGINT AS hours, weeks,
    round_even(exact_mean, 0) / 10000 AS mean_rate,
    round_even(exact_median, 0) / 10000 AS median_rate,
    if(establishment = 'Remote CA', NULL, employees) AS not_remote,
    if(establishment = 'Remote CA', employees, 0) AS remote
FROM figures LEFT JOIN sites USING (establishment)
