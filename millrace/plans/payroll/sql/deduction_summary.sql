-- uses: pay_rows
WITH plans(place, plan, plan_group) AS (
    VALUES (1, 'MED2', 'Medical'), (2, 'MED1', 'Medical'), (3, 'VIS1', 'Ancillary'),
        (4, 'DEN1', 'Ancillary'), (5, 'LIFE', 'Life')
)
SELECT row_number() OVER (ORDER BY max(place), plan NULLS LAST, plan_option, description)
    AS sort_no,
    if(plan IS NULL, 'subtotal', 'detail') AS row_type, plan_group, plan, plan_option, description,
    sum(amount) AS amount, count(*) AS lines
FROM pay_rows JOIN plans USING (plan)
GROUP BY GROUPING SETS ((plan_group), (plan_group, plan, plan_option, description))
