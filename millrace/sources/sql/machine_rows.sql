-- Every row of the machine master, cleaned; null waste standards stay null.
SELECT
    rec_no, std_knots, std_setup, std_weight, std_header, std_beam,
    trim(coalesce(COLUMNS(['machine', 'machine_type', 'description', 'plant', 'np']), ''),
        E' \t\r\n' || chr(160)),
    coalesce(COLUMNS(['first_min', 'subsequent_min', 'eject_min', 'measure_min', 'speed']), 0)
FROM machines
