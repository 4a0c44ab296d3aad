-- uses: product_master
SELECT * FROM product_master WHERE planning_group <> ''
