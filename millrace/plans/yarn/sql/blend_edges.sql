-- Each blend's distinct components.
-- uses: yarn_master, blend_entries
SELECT [y.yarn_type, y.yarn_color] AS blend, [e.yarn_type, e.yarn_color] AS component,
    coalesce(sum(pct), 0) AS pct
FROM yarn_master AS y JOIN blend_entries AS e USING (rec_no) GROUP BY ALL
