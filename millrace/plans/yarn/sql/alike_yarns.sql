-- uses: blend_edges
SELECT blend[1] AS yarn_type, blend[2] AS yarn_color, (min(blend) OVER kin)[1] AS lead_type,
    (min(blend) OVER kin)[2] AS lead_color, count(*) OVER kin AS family_size,
    len(composition)::INT AS components
FROM (
    SELECT blend, list({'of': component, 'pct': pct} ORDER BY component) AS composition
    FROM blend_edges GROUP BY blend
)
WINDOW kin AS (PARTITION BY composition) QUALIFY family_size > 1
