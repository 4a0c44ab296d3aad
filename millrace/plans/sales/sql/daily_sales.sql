-- uses: invoice_rows
SELECT category, salesperson,
    if(regexp_full_match(calendar_day, '[0-9]{8}') AND calendar_day >= '1900',
        try_strptime(calendar_day, '%Y%m%d')::DATE, NULL) AS sale_date,
    coalesce(sum(net_sales), 0) AS net_sales, count(*) AS lines
FROM invoice_rows GROUP BY ALL
