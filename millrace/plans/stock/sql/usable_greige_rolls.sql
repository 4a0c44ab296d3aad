-- uses: stock_rows
SELECT *, (length_ft::HUGEINT * 12 + length_in) * (width_ft::HUGEINT * 12 + width_in) AS area
FROM stock_rows
WHERE kind = 'GRG' AND color = '' AND status NOT IN (7, 9) AND available_ft > 1
    AND length_ft >= 25 AND dye_date < 1 AND dye_flag <> 'Y' AND location <> 'LOST'
    AND scheduled_color < '1' AND dye_lot < '1'
