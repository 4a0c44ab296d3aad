-- Each event once, with its date, its time if that is real, and its length.
-- uses: event_rows, serial_days
SELECT e.*, d.day AS event_date, feet + inches / 12 AS length_ft,
    CASE WHEN hhmmss BETWEEN 0 AND 235959 AND hhmmss // 100 % 100 < 60 AND hhmmss % 100 < 60
        THEN d.day + to_seconds(hhmmss // 10000 * 3600 + hhmmss // 100 % 100 * 60 + hhmmss % 100)
    END AS event_time
FROM (SELECT DISTINCT * FROM event_rows) AS e
LEFT JOIN serial_days AS d ON d.serial = e.event_day
