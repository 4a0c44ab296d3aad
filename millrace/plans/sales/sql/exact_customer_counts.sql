-- The true counts behind the estimated customers per brand and category.
-- uses: invoice_rows, serial_days
WITH sales AS (
    SELECT brand, category, date_trunc('month', day)::DATE AS month, customer
    FROM invoice_rows JOIN serial_days ON serial = invoice_day
    WHERE doc_type = 'I' AND customer <> ''
)
SELECT brand, category, m.month, count(*) FILTER (s.month = m.month) AS lines,
    count(DISTINCT customer) FILTER (s.month = m.month) AS customers,
    count(DISTINCT customer) AS customers_12m
FROM (SELECT DISTINCT brand, category, month FROM sales) AS m
JOIN sales AS s USING (brand, category)
WHERE date_diff('month', s.month, m.month) BETWEEN 0 AND 11
GROUP BY ALL
