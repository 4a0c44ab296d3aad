-- uses: watched_styles, greige_usage
WITH overridden AS (
    SELECT style, coalesce(usage_override, usage) AS amount
    FROM greige_usage JOIN watched_styles USING (style)
)
SELECT w.style,
    CASE WHEN is_sample OR is_dropped THEN NULL WHEN own.amount IS NULL THEN 0
        ELSE own.amount + coalesce(donor.amount, 0) END AS usage,
    CASE WHEN is_sample THEN 'Samples' WHEN is_dropped THEN 'Drop Listed' END AS label
FROM watched_styles AS w
LEFT JOIN overridden AS own ON own.style = w.style
LEFT JOIN overridden AS donor ON donor.style = nullif(w.donor_style, '')
