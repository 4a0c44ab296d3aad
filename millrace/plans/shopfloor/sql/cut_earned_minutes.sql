-- uses: cuts_by_view
SELECT event_id, machine, report_day, shift, cut_min, eject_min, measure_min
FROM cuts_by_view WHERE seen = 'all'
