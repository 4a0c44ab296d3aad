-- The weeks that the planners look ahead.
SELECT n::INT AS week FROM range(1, 21) AS t(n)
