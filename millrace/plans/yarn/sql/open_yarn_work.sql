-- uses: yarn_record_rows, serial_days
SELECT order_no, process, yarn_type, yarn_color, lot, planner_date AS due, lbs AS scheduled,
    done_lbs AS produced, lbs - done_lbs AS remaining
FROM yarn_record_rows LEFT JOIN serial_days ON serial = record_day
WHERE kind = 'STEP' AND warehouse = 'R1' AND status = 0 AND completed_day = 0 AND complete <> 'Y'
