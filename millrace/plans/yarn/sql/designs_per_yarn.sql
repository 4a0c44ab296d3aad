-- uses: yarn_recipes
SELECT yarn_type, yarn_color, count(DISTINCT (style, color, size)) AS sku_count
FROM yarn_recipes GROUP BY ALL
