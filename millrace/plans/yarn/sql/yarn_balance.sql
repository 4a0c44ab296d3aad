-- uses: exact_yarn_balance
SELECT * REPLACE (demand / 12 AS demand, balance / 12 AS balance) FROM exact_yarn_balance
