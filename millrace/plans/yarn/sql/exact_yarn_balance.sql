-- The yarn balance with demand and balance in twelfths of a pound.
-- uses: yarn_master, exact_yarn_demand, exact_blend_demand, yarn_lot_ledger, pending_yarn_orders
-- uses: horizon
WITH listed AS (
    FROM yarn_master WHERE planning_group <> ''
), planned AS (
    SELECT yarn_type, yarn_color FROM listed
    UNION SELECT yarn_type, yarn_color FROM exact_yarn_demand
), stock AS (
    SELECT yarn_type, yarn_color, sum(fin_lbs) FILTER (fin_lbs >= 500) AS fin_lbs,
        sum(wip_lbs) AS wip_lbs
    FROM yarn_lot_ledger GROUP BY ALL
), arriving AS (
    SELECT yarn_type, yarn_color, week, sum(balance) AS arrivals FROM pending_yarn_orders
    WHERE lot IN (SELECT lot FROM yarn_lot_ledger WHERE fin_lbs >= 500 OR pending > 0) GROUP BY ALL
), needed AS (
    SELECT yarn_type, yarn_color, week, sum(twelfths) AS demand
    FROM (FROM exact_blend_demand UNION ALL
        SELECT * REPLACE (twelfths::DECIMAL(38, 16) AS twelfths) FROM exact_yarn_demand)
    GROUP BY ALL
), weeks AS (
    SELECT coalesce(planning_group, 'Unlisted') AS planning_group,
        coalesce(color_group, 'Unlisted') AS color_group, yarn_type, yarn_color,
        coalesce(supplier, '') AS supplier, week,
        coalesce(COLUMNS(['fin_lbs', 'wip_lbs', 'arrivals', 'demand']), 0)
    FROM (FROM planned, horizon)
    LEFT JOIN listed USING (yarn_type, yarn_color)
    LEFT JOIN stock USING (yarn_type, yarn_color)
    LEFT JOIN arriving USING (yarn_type, yarn_color, week)
    LEFT JOIN needed USING (yarn_type, yarn_color, week)
)
SELECT *, (12 * (fin_lbs + wip_lbs + sum(arrivals) OVER so_far))::DECIMAL(38, 16)
    - sum(demand) OVER so_far AS balance
FROM weeks WINDOW so_far AS (PARTITION BY yarn_type, yarn_color ORDER BY week)
