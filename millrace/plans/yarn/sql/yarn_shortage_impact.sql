-- uses: production_plan, yarn_recipes, exact_yarn_balance
WITH balances AS (
    SELECT yarn_type, yarn_color, week, balance,
        min(week) FILTER (balance < 0) OVER (PARTITION BY yarn_type, yarn_color) AS short_since
    FROM exact_yarn_balance
)
SELECT style, color, size, back, week, order_type, order_lf, count(*) OVER an_order AS yarns,
    count(*) FILTER (b.balance < 0) OVER an_order AS short_yarns, yarn_type, yarn_color,
    b.balance / 12 AS balance, short_since
FROM production_plan
JOIN (
    SELECT DISTINCT style, color, size, yarn_type, yarn_color FROM yarn_recipes WHERE oz_per_sy > 0
) USING (style, color, size)
JOIN balances AS b USING (yarn_type, yarn_color, week)
WINDOW an_order AS (PARTITION BY style, color, size, back, week)
QUALIFY row_number() OVER (an_order ORDER BY b.balance, yarn_type, yarn_color) = 1
    AND b.balance < 0
