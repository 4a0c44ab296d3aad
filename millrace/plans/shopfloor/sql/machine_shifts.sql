-- Each staffed shift, with its bounds in seconds from the report day's midnight.
-- uses: machine_master, shift_entries
SELECT machine, shift, hours,
    start_sec - 3600 - if(end_sec <= start_sec AND shift = 3, 86400, 0) AS opens,
    end_sec - 3600 + if(end_sec <= start_sec AND shift <> 3, 86400, 0) AS closes
FROM machine_master JOIN (
    FROM shift_entries QUALIFY position = min(position) OVER (PARTITION BY rec_no, shift)
) USING (rec_no)
WHERE hours > 0 AND start_sec BETWEEN 0 AND 86399 AND end_sec BETWEEN 0 AND 86399
