-- Today, 2026-01-23, lies in week 4 of fiscal 2026.
-- uses: fiscal_calendar
WITH flags AS (
    SELECT day, (day - DATE '2026-01-23')::INT AS day_offset,
        ((week_start - DATE '2026-01-18') // 7)::INT AS week_offset,
        (fiscal_year - 2026) * 12 + month - 1 AS month_offset,
        (fiscal_year - 2026) * 4 + quarter - 1 AS quarter_offset, fiscal_year - 2026 AS year_offset,
        day_offset = 0 AS is_day, week_offset = 0 AS is_week, month_offset = 0 AS is_month,
        quarter_offset = 0 AS is_quarter, year_offset = 0 AS is_year,
        week_offset = -1 AS prior_week, month_offset = -1 AS prior_month,
        quarter_offset = -1 AS prior_quarter, prior_week AS last_complete_week,
        prior_month AS last_complete_month, prior_quarter AS last_complete_quarter,
        week_offset BETWEEN -51 AND 0 AS rolling_weeks,
        month_offset BETWEEN -11 AND 0 AS rolling_months,
        quarter_offset BETWEEN -3 AND 0 AS rolling_quarters,
        is_year AND day_offset <= 0 AS year_to_date,
        fiscal_year = 2025 AND week <= 4 AS prior_year_to_date,
        fiscal_year = 2025 AND week = 4 AS prior_year_week,
        fiscal_year = 2025 AND month = 1 AS prior_year_month,
        fiscal_year = 2025 AND quarter = 1 AS prior_year_quarter,
        day_of_week IN (0, 6) AS is_weekend
    FROM fiscal_calendar
)
SELECT day, COLUMNS('_offset$'), nullif(COLUMNS('^(is|prior|last|rolling|year_to)_'), false)
FROM flags
