-- Every row of the product master, cleaned.
SELECT
    rec_no, greige,
    trim(coalesce(COLUMNS(['style', 'color', 'size', 'back', 'style_name', 'color_name',
        'product_type', 'dye_type', 'running_line', 'planning_group', 'color_group', 'spec_style']),
        ''), E' \t\r\n' || chr(160)),
    coalesce(COLUMNS(['roll_size', 'face_wt', 'pieces', 'sq_in']), 0)
FROM products
