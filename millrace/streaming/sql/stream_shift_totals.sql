-- uses: shifted_events
SELECT report_day, machine, shift, count(*) AS cuts, sum(length_ft) AS cut_ft,
    min(event_time) AS first_cut, max(event_time) AS last_cut
FROM shifted_events WHERE code = 'CUT' AND shift IS NOT NULL GROUP BY ALL
