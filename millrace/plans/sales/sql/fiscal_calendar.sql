-- Periods are found by grouping the days of a span that is a year wider at both ends.
-- uses: invoice_rows, serial_days
WITH latest AS (
    SELECT year(max(day)) AS y FROM invoice_rows JOIN serial_days ON serial = invoice_day
), days AS (
    SELECT y, unnest(generate_series(
        make_date(y - 11, 1, 1), make_date(y + 16, 12, 31), INTERVAL 1 DAY))::DATE AS day
    FROM latest
), weeks AS (
    SELECT *, day - dayofweek(day)::INT AS week_start, year(week_start + 6)::INT AS fiscal_year,
        make_date(fiscal_year, 1, 1) AS new_year, new_year - dayofweek(new_year)::INT AS year_start,
        ((day - year_start) // 7 + 1)::INT AS week
    FROM days
), months AS (
    SELECT *,
        len([w for w in [1, 6, 10, 14, 19, 23, 27, 32, 36, 40, 45, 49] if w <= week])::INT AS month
    FROM weeks
), periods AS (
    SELECT *, (month + 2) // 3 AS quarter, min(day) OVER m AS month_start,
        max(day) OVER m AS month_end, min(day) OVER q AS quarter_start,
            max(day) OVER q AS quarter_end
    FROM months
    WINDOW m AS (PARTITION BY fiscal_year, month), q AS (PARTITION BY fiscal_year, (month + 2) // 3)
)
SELECT day, year(day)::INT AS calendar_year, month(day)::INT AS calendar_month,
    monthname(day) AS calendar_month_name, fiscal_year, quarter, month,
    monthname(make_date(2000, month, 1)) AS month_name, week,
    ((day - month_start) // 7 + 1)::INT AS week_of_month,
    ((month_end - month_start + 1) // 7)::INT AS weeks_in_month, dayofweek(day)::INT AS day_of_week,
    dayname(day) AS day_name, (day - month_start + 1)::INT AS day_of_month,
    (day - year_start + 1)::INT AS day_of_year, week_start, week_start + 6 AS week_end, month_start,
    month_end, quarter_start, quarter_end, month_name[1:3] || ' ' || fiscal_year AS month_label,
    fiscal_year * 100 + month AS month_key, fiscal_year || ' Week ' || week AS week_label,
    printf('%dW%02d', fiscal_year, week) AS week_key,
    fiscal_year || ' Q' || quarter AS quarter_label, fiscal_year || 'Q0' || quarter AS quarter_key
FROM periods WHERE year(day) BETWEEN y - 10 AND y + 15
