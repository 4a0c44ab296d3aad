-- The first record of each machine.
-- uses: machine_rows
SELECT * FROM machine_rows
QUALIFY rec_no = min(rec_no) OVER (PARTITION BY machine)
