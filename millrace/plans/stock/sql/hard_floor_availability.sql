-- The figures of the drop report for every SKU that has any, whether or not it is dropping.
-- uses: stock_rows, order_rows, mill_order_rows, product_master
WITH movements AS (
    SELECT style, color, size, back, warehouse, kind, cases AS qty
    FROM stock_rows WHERE kind = 'CASE' AND status = 0 OR kind = 'RSV'
    UNION ALL
    SELECT style, color, size, back, warehouse, 'ORDER', qty - shipped_qty
    FROM order_rows WHERE complete <> 'Y' AND closed_day = 0 AND qty > shipped_qty
    UNION ALL
    SELECT style, color, size, back, warehouse, kind, qty - completed_qty
    FROM mill_order_rows WHERE kind = 'PRD' AND complete <> 'Y'
), areas AS (
    SELECT *, qty * coalesce(pieces * sq_in, 0) / 144 AS area
    FROM movements LEFT JOIN product_master USING (style, color, size, back)
    WHERE back IN ('H1', 'H2') AND size IN ('0748', '0960') AND warehouse IN ('80', '59', '03')
)
SELECT style, color, size, back, sum(if(kind = 'CASE', area, 0)) AS on_hand,
    sum(if(kind = 'ORDER', area, 0)) AS assigned, sum(if(kind = 'RSV', area, 0)) AS reserved,
    sum(if(kind = 'PRD', qty, 0))::DOUBLE AS on_order,
    on_hand - assigned - reserved + on_order AS available
FROM areas GROUP BY style, color, size, back
