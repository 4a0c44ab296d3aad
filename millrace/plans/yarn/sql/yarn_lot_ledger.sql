-- uses: yarn_stock_by_lot, pending_yarn_orders, yarn_issue_adjustments, designs_per_yarn
WITH bookings AS (
    SELECT lot, yarn_type, yarn_color, if(stage = 'FIN', 1, 4) AS source, lbs FROM yarn_stock_by_lot
    UNION ALL SELECT lot, yarn_type, yarn_color, 2, adjustment FROM yarn_issue_adjustments
    UNION ALL SELECT lot, yarn_type, yarn_color, 3, balance FROM pending_yarn_orders
), owners AS (
    SELECT DISTINCT ON (lot) lot, yarn_type, yarn_color FROM bookings
    ORDER BY source, yarn_type, yarn_color
), sums AS (
    SELECT lot, sum(if(source = 1, lbs, 0)) AS fin_lbs, sum(if(source = 4, lbs, 0)) AS wip_lbs,
        sum(if(source = 3, lbs, 0)) AS pending, sum(if(source = 2, lbs, 0)) AS adjustment
    FROM bookings GROUP BY lot
)
SELECT lot, yarn_type, yarn_color, coalesce(sku_count, 0) AS sku_count, fin_lbs, wip_lbs, pending,
    adjustment, fin_lbs + pending + adjustment AS total
FROM owners JOIN sums USING (lot) LEFT JOIN designs_per_yarn USING (yarn_type, yarn_color)
