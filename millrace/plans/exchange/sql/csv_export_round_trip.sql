SELECT rec_no,
    trim(coalesce(COLUMNS(['style', 'color', 'size', 'back', 'style_name', 'color_name',
        'planning_group', 'notes']), ''), E' \t\r\n' || chr(160)),
    roll_size, face_wt
FROM (SELECT *, greige.notes FROM products)
