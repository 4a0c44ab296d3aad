-- uses: cuts_by_view
WITH timed AS (
    SELECT *, if(user_code = lag(user_code) OVER a_day,
        date_diff('second', lag(event_time) OVER a_day, event_time), 0) AS active
    FROM cuts_by_view WHERE seen = 'all'
    WINDOW a_day AS (PARTITION BY machine, report_day ORDER BY event_time, event_id)
)
SELECT report_day, machine, shift, user_code, sum(active) / 3600 AS active_hours,
    sum(length_ft) AS cut_ft, count(*) AS cuts, count(*) FILTER (is_first) AS rolls,
    cuts - rolls AS subsequent_cuts, count(*) FILTER (giveaway) AS giveaways,
    count(*) FILTER (short_roll) AS short_rolls, coalesce(sum(gave_away_ft), 0) AS gave_away_ft,
    coalesce(sum(remeasured_ft) FILTER (short_roll), 0) AS eject_ft,
    coalesce(sum(remeasured_ft) FILTER (NOT short_roll), 0) AS measured_ft,
    coalesce(sum(cut_min) FILTER (is_first), 0) AS first_cut_min,
    coalesce(sum(cut_min) FILTER (NOT is_first), 0) AS subsequent_cut_min,
    coalesce(sum(eject_min), 0) AS eject_min, coalesce(sum(measure_min), 0) AS measure_min
FROM timed GROUP BY report_day, machine, shift, user_code
