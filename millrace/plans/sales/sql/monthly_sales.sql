-- The sales side of the comparison with the budget, for the years that the calendar spans.
-- uses: invoice_rows, serial_days, fiscal_calendar
SELECT territory, fiscal_year, month, coalesce(sum(net_sales), 0) AS net_sales
FROM invoice_rows JOIN serial_days ON serial = invoice_day JOIN fiscal_calendar USING (day)
GROUP BY ALL
