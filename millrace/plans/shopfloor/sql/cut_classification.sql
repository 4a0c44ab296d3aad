-- uses: cuts_by_view
SELECT * EXCLUDE (seen, cut_min, eject_min, measure_min) FROM cuts_by_view WHERE seen = 'all'
