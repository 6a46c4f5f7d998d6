-- The fact that the run of 9 March leaves.
-- uses: rebuilt_days
SELECT * EXCLUDE (is_due) FROM rebuilt_days WHERE is_due AND load_dt = DATE '2024-03-09'
