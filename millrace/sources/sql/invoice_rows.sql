-- Invoice lines, cleaned; null amounts stay null.
SELECT
    invoice, sy, price, net_sales, rebates,
    trim(coalesce(COLUMNS(['doc_type', 'calendar_day', 'customer', 'in_house', 'salesperson',
        'style', 'color', 'category', 'brand', 'warehouse']), ''), E' \t\r\n' || chr(160)),
    coalesce(COLUMNS(['invoice_day', 'territory']), 0)
FROM invoice_lines
