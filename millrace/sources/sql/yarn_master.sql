-- The first record of each yarn.
-- uses: yarn_rows
SELECT * FROM yarn_rows
QUALIFY rec_no = min(rec_no) OVER (PARTITION BY yarn_type, yarn_color)
