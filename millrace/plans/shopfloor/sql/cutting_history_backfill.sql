-- Works out all days in one piece: where the periods are cut must make no difference.
-- uses: cuts_by_view
SELECT report_day, machine, shift, count(*) AS cuts, count(*) FILTER (is_first) AS rolls,
    count(*) FILTER (giveaway) AS giveaways, sum(round(length_ft * 12))::BIGINT AS cut_inches
FROM cuts_by_view WHERE seen = 'all' GROUP BY report_day, machine, shift
