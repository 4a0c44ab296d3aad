-- Lists every path.
-- uses: blend_edges
WITH RECURSIVE walks(visited, reached, share) AS (
    SELECT [blend], component, pct / 100 FROM blend_edges
    UNION ALL
    SELECT list_append(visited, reached), component, share * pct / 100
    FROM walks JOIN blend_edges ON blend = reached WHERE NOT list_contains(visited, reached)
)
SELECT visited[1][1] AS yarn_type, visited[1][2] AS yarn_color, reached[1] AS base_type,
    reached[2] AS base_color, sum(share) AS share, count(*) AS paths,
    min(len(visited))::INT AS min_depth, max(len(visited))::INT AS max_depth
FROM walks ANTI JOIN blend_edges ON blend = reached GROUP BY ALL
