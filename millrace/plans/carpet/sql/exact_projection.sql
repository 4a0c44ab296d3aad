-- The weekly balances as decimals.
-- uses: exact_positions, horizon, forecast_load, flow_rows
WITH flows AS (
    SELECT style, color, size, back, week, sum(qty) FILTER (flow = 'production') AS receipts,
        sum(qty) FILTER (flow = 'shipments') AS shipments
    FROM flow_rows GROUP BY ALL
), weeks AS (
    SELECT style, color, size, back, week, stock, position_lf,
        coalesce(sy, 0) * 0.75 AS forecast_lf,
        coalesce(receipts, 0) AS receipts, coalesce(shipments, 0) AS shipments
    FROM (FROM exact_positions, horizon)
    LEFT JOIN forecast_load USING (style, color, size, back, week)
    LEFT JOIN flows USING (style, color, size, back, week)
)
SELECT *, position_lf - sum(forecast_lf) OVER so_far AS netted_close,
    stock + sum(receipts - shipments - forecast_lf) OVER so_far AS phased_close
FROM weeks WINDOW so_far AS (PARTITION BY style, color, size, back ORDER BY week)
