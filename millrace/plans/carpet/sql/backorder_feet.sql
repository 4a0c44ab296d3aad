-- uses: unassigned_lines, product_specs
SELECT u.*, (qty * if(uom = 'RL', roll_size, 1))::DOUBLE AS lf
FROM unassigned_lines AS u JOIN product_specs USING (style, color, size, back)
