-- uses: roll_balances
SELECT tag AS roll, count(*) AS balances, arg_min(size, n) AS opening, arg_max(size, n) AS closing,
    sum(cut)::BIGINT AS cut, sum(waste)::BIGINT AS waste, sum(greatest(gap, 0))::BIGINT AS lost,
    sum(greatest(-gap, 0))::BIGINT AS gained, count(*) FILTER (gap <> 0) AS mismatches
FROM roll_balances GROUP BY tag HAVING count(*) > 1
