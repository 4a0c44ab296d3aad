-- Works out the figures of the turn of the year and of today, and keeps those that differ.
-- uses: cuts_by_view
WITH figures AS (
    SELECT report_day, machine, shift, seen, count(*) AS cuts, count(*) FILTER (is_first) AS rolls,
        count(*) FILTER (giveaway) AS giveaways, sum(round(length_ft * 12))::BIGINT AS cut_inches
    FROM cuts_by_view GROUP BY report_day, machine, shift, seen
), compared AS (
    SELECT report_day, machine, shift,
        CASE WHEN sent.seen IS NULL THEN 'new' WHEN today.seen IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
        coalesce(today.cuts, 0) - coalesce(sent.cuts, 0) AS cuts,
        coalesce(today.rolls, 0) - coalesce(sent.rolls, 0) AS rolls,
        coalesce(today.giveaways, 0) - coalesce(sent.giveaways, 0) AS giveaways,
        coalesce(today.cut_inches, 0) - coalesce(sent.cut_inches, 0) AS cut_inches
    FROM (FROM figures WHERE seen = 'early') sent
    FULL JOIN (FROM figures WHERE seen = 'all') today USING (report_day, machine, shift)
)
FROM compared WHERE [cuts, rolls, giveaways, cut_inches] <> [0, 0, 0, 0]
