-- uses: roll_balances
SELECT tag AS roll, event_id, event_time, machine, user_code, size + gap AS expected,
    size AS scanned, gap
FROM roll_balances WHERE gap <> 0
