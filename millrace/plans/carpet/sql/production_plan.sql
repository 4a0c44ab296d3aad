-- uses: exact_plan
SELECT * REPLACE (order_lf::DOUBLE AS order_lf) FROM exact_plan
