-- Works out each version from the events that it saw, then joins up equal neighbours.
-- uses: cuts_by_view
WITH versions AS (
    SELECT report_day, machine, shift,
        list_position(['october', 'december', 'early', 'all'], seen) AS version,
        {'cuts': count(*), 'rolls': count(*) FILTER (is_first),
            'giveaways': count(*) FILTER (giveaway),
            'cut_inches': sum(round(length_ft * 12))::BIGINT} AS figures
    FROM cuts_by_view GROUP BY report_day, machine, shift, seen
), starts AS (
    FROM versions
    QUALIFY figures IS DISTINCT FROM
        lag(figures) OVER (PARTITION BY report_day, machine, shift ORDER BY version)
)
SELECT report_day, machine, shift, version AS from_version,
    lead(version, 1, 5) OVER a_shift - 1 AS to_version,
    row_number() OVER a_shift > 1 AS restated, figures.*
FROM starts WINDOW a_shift AS (PARTITION BY report_day, machine, shift ORDER BY version)
