-- uses: exact_yarn_balance
WITH RECURSIVE steps(planning_group, color_group, balances, week, lift, ordered) AS (
    SELECT planning_group, color_group, list(balance ORDER BY week), 4, 0::DECIMAL(38, 16),
        0::DECIMAL(38, 16)
    FROM (
        SELECT planning_group, color_group, week, sum(balance) AS balance
        FROM exact_yarn_balance GROUP BY ALL
    ) GROUP BY planning_group, color_group
    UNION ALL
    SELECT planning_group, color_group, balances, week + 1, lift + abs(shortfall), shortfall
    FROM (
        SELECT *, if(list_max(balances[week + 1:]) + lift < 0, balances[week + 4] + lift, 0)
            AS shortfall
        FROM steps WHERE week < 17
    )
)
SELECT planning_group, color_group, week, ordered / 12 AS recommended FROM steps WHERE week >= 5
