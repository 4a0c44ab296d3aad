-- uses: product_master
SELECT style, trim(coalesce(COLUMNS(['notes', 'donor_style']), ''), E' \t\r\n' || chr(160)),
    coalesce(backorder, 0) AS backorder, usage_override, is_sample, is_dropped
FROM (
    SELECT style, unnest(arg_min(greige, rec_no))
    FROM product_master WHERE color = '' AND greige IS NOT NULL GROUP BY style
)
