-- Every valid day serial with its date, and the date and weeks that the planners make of it.
SELECT serial, day, day + 1 AS planner_date,
    greatest(floor((day + 1 - DATE '2026-01-18') / 7), 1)::INT AS weeks_out,
    least(greatest(floor((day + 1 - DATE '2026-01-18') / 7) + 1, 1), 20)::INT AS plan_week
FROM (SELECT n::INT AS serial, DATE '1900-12-31' + n::INT AS day FROM range(1, 100000) AS t(n))
