-- Open production by the design that is made and by plan week.
-- uses: open_production
SELECT made_style AS style, made_color AS color, made_size AS size,
    least(greatest(floor((promise_date - DATE '2026-01-18') / 7) + 1, 1), 20)::INT AS week,
    qty AS feet
FROM open_production
