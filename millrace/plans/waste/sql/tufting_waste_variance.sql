-- uses: tufting_waste_vs_standard
SELECT machine, np, orders, feet,
    std_knots, act_knots, std_knots - act_knots AS var_knots,
    std_setup, act_setup, std_setup - act_setup AS var_setup,
    std_weight, act_weight, std_weight - act_weight AS var_weight,
    std_header, act_header, std_header - act_header AS var_header,
    std_beam, act_beam, std_beam - act_beam AS var_beam,
    std_knots + std_setup + std_weight + std_header + std_beam AS std_total,
    act_knots + act_setup + act_weight + act_header + act_beam AS act_total,
    std_total - act_total AS var_total
FROM (
    SELECT machine, np, count(*) AS orders, coalesce(sum(COLUMNS('^(feet|std_|act_)')), 0)
    FROM tufting_waste_vs_standard GROUP BY machine, np
)
