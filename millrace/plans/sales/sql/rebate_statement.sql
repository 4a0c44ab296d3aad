-- uses: invoice_rows
WITH entries AS (
    SELECT invoice, style, color, category, brand, sy, net_sales, rate, accrual,
        string_split(customer, ' - ') AS caption,
        trim(coalesce(COLUMNS(['contract', 'rebate_type', 'transaction_code', 'accrual_month',
            'invoice_date']), ''), E' \t\r\n' || chr(160))
    FROM (SELECT *, unnest(rebates, recursive := true) FROM invoice_rows)
), details AS (
    SELECT contract, 'detail' AS row_type,
        trim(coalesce(array_to_string(caption[2:], ' - '), ''), E' \t\r\n' || chr(160)) AS name,
        trim(caption[1], E' \t\r\n' || chr(160)) AS customer_no,
        if(regexp_full_match(invoice_date, '[0-9]{1,6}'), try_strptime(
            padded[1:4] || if(padded[5:6] < '30', '20', '19') || padded[5:6], '%m%d%Y')::DATE,
            NULL) AS invoice_date,
        invoice, style, color, category, brand, sy, net_sales, rate::DOUBLE AS rate, accrual
    FROM (SELECT *, lpad(invoice_date, 6, '0') AS padded FROM entries)
    WHERE accrual_month IN ('2025-10', '2025-11', '2025-12') AND transaction_code IN ('ACR', 'ADJ')
        AND rebate_type IN ('VOLUME', 'COOP')
)
SELECT contract,
    dense_rank() OVER (PARTITION BY contract
        ORDER BY name, row_type, invoice_date NULLS FIRST, invoice) AS sort_no,
    row_type, if(row_type = 'total', 'Total - ', '') || name AS customer_name, customer_no,
    invoice_date, invoice, style, color, category, brand, sy, net_sales, rate, accrual
FROM (
    FROM details
    UNION ALL BY NAME
    SELECT contract, 'total' AS row_type, name, sum(sy) AS sy, sum(net_sales) AS net_sales,
        avg(rate) AS rate, sum(accrual) AS accrual
    FROM details GROUP BY contract, name
)
