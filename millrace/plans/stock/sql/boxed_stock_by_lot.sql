-- uses: stock_rows, product_master
SELECT style, color, size, back, if(dye_lot = '', plan_lot, dye_lot) AS lot, sum(cases) AS cases,
    sum(cases * coalesce(pieces * sq_in, 0)) / 144 AS area
FROM stock_rows LEFT JOIN product_master USING (style, color, size, back)
WHERE kind = 'CASE' AND status = 0 AND back IN ('H1', 'H2') AND size IN ('0748', '0960')
    AND warehouse IN ('80', '59', '03')
GROUP BY ALL
