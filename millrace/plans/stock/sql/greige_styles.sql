-- uses: watched_styles, product_master, spec_entries, machine_master
SELECT style, coalesce(plant, '') AS plant,
    coalesce(min(style_name) FILTER (style_name <> ''), '') AS style_name,
    coalesce(min(s.machine) FILTER (s.machine <> ''), '') AS machine,
    coalesce(min(description) FILTER (description <> ''), '') AS machine_description
FROM product_master AS p
SEMI JOIN watched_styles USING (style)
LEFT JOIN spec_entries AS s
    ON s.rec_no = p.rec_no AND process = 'TFT' AND active = 'Y' AND approved = 'Y'
LEFT JOIN machine_master AS m ON m.machine = s.machine
WHERE color = '' GROUP BY 1, 2
