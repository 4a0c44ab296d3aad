-- uses: pay_rows
SELECT *, greatest(hours_worked - 40, 0) - dt_hours AS qualifying_hours,
    if(ot_hours = 0, 0, qualifying_hours / ot_hours * ot_pay / 3) + ot_adjustment / 3
        + (dt_pay + dt_adjustment) / 4 AS premium
FROM (
    SELECT employee, company, check_date, period_end, sum(worked) AS hours_worked,
        sum(if(ot, hours_paid, 0)) AS ot_hours, sum(if(dt, hours_paid, 0)) AS dt_hours,
        sum(if(ot AND worked <> 0, gross, 0)) AS ot_pay,
        sum(if(dt AND hours_paid <> 0, gross, 0)) AS dt_pay,
        sum(if(ot AND worked = 0, gross, 0)) AS ot_adjustment,
        sum(if(dt AND worked = 0, gross, 0)) AS dt_adjustment
    FROM (
        SELECT *, hours_worked AS worked, pay_code IN (100, 101, 105) AS ot, pay_code = 102 AS dt
        FROM pay_rows
    )
    WHERE pay_code = 1 OR ot OR dt GROUP BY ALL
)
