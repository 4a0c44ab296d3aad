-- Yarn records, cleaned.
SELECT
    trim(coalesce(COLUMNS(['kind', 'yarn_type', 'yarn_color', 'lot', 'order_no', 'process',
        'warehouse', 'location', 'complete', 'txn_type']), ''), E' \t\r\n' || chr(160)),
    coalesce(COLUMNS(['status', 'lbs', 'done_lbs', 'issued_lbs', 'returned_lbs', 'cones', 'quality',
        'record_day', 'completed_day']), 0)
FROM yarn_records
