-- uses: open_production, outgoing_demand
SELECT 'production' AS flow, style, color, size, back, weeks_out AS week, qty
FROM open_production WHERE weeks_out <= 20
UNION ALL
SELECT 'shipments', style, color, size, back, weeks_out, qty
FROM outgoing_demand WHERE weeks_out <= 20
