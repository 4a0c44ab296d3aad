-- uses: mill_order_rows, waste_tickets, machine_master
SELECT prod_order, machine, coalesce(np, '') AS np, style, qty AS feet,
    std_knots, sum(lbs) FILTER (category = 'RUN KNOTS THROUGH') AS act_knots,
    std_setup, sum(lbs) FILTER (category = 'TUFTING SET UP') AS act_setup,
    std_weight, sum(lbs) FILTER (category = 'WEIGHT CHECK') AS act_weight,
    std_header, sum(lbs) FILTER (category = 'DYE HEADER CHECK') AS act_header,
    std_beam, sum(lbs) FILTER (category = 'BEAM YARN WASTE') AS act_beam
FROM mill_order_rows JOIN waste_tickets USING (prod_order) LEFT JOIN machine_master USING (machine)
WHERE kind = 'TFT' GROUP BY ALL
