-- uses: waste_list
SELECT * EXCLUDE (modified) FROM waste_list
WHERE entered_at::DATE BETWEEN DATE '2025-08-03' AND DATE '2026-01-17'
