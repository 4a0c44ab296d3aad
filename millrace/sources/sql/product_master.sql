-- The first record of each SKU.
-- uses: product_rows
SELECT * FROM product_rows
QUALIFY rec_no = min(rec_no) OVER (PARTITION BY style, color, size, back)
