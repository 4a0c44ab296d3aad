-- Pay lines, cleaned.
SELECT
    trans_no, employee, check_date, period_end, rate,
    trim(coalesce(COLUMNS(['name', 'tax_id', 'sex', 'state', 'on_roster', 'job_name', 'pay_freq',
        'employment_status', 'company', 'company_tax_id', 'plan', 'plan_option', 'description']),
        ''), E' \t\r\n' || chr(160)),
    coalesce(COLUMNS(['ethnicity_code', 'job_code', 'salary', 'periods', 'wages', 'weeks', 'unit',
        'pay_code', 'hours_paid', 'hours_worked', 'gross', 'amount']), 0)
FROM pay_lines
