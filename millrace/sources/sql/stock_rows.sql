-- Stock units, cleaned.
SELECT
    trim(coalesce(COLUMNS(['roll', 'kind', 'style', 'color', 'size', 'back', 'warehouse',
        'location', 'dye_lot', 'sales_flag', 'scheduled_color', 'dye_flag', 'plan_lot']), ''),
        E' \t\r\n' || chr(160)),
    coalesce(COLUMNS(['status', 'quality', 'available_ft', 'balance_ft', 'order_no', 'order_line',
        'length_ft', 'length_in', 'width_ft', 'width_in', 'dye_date', 'cases']), 0)
FROM stock_units
