-- uses: rule_matches
SELECT * EXCLUDE (snapshot_dt) FROM rule_matches WHERE snapshot_dt = DATE '2024-03-14'
