-- The cuts from which time standards are fitted.
-- uses: cut_classification
SELECT machine, is_first, length_ft,
    date_diff('second', lag(event_time) OVER a_shift, event_time) / 60 AS minutes
FROM cut_classification
WINDOW a_shift AS (PARTITION BY machine, report_day, shift ORDER BY event_time, event_id)
QUALIFY user_code = lag(user_code) OVER a_shift AND minutes > 0 AND minutes <= 15
