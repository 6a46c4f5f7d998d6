-- The matches of the newest master, each with the first date of its last unbroken series of matches.
-- uses: rule_matches
WITH days AS (
    SELECT snapshot_dt, row_number() OVER (ORDER BY snapshot_dt DESC) AS age
    FROM (SELECT DISTINCT snapshot_dt FROM agency_master)
), unbroken AS (
    SELECT m.* FROM rule_matches m JOIN days USING (snapshot_dt)
    QUALIFY age = row_number() OVER (PARTITION BY file_id, line_id, agency_cd ORDER BY age)
)
SELECT file_id, line_id, agency_cd, customer_id, vendor_type_cd, vendor_cd, action_cd, scope,
       min(snapshot_dt) AS inserted_dt
FROM unbroken
GROUP BY ALL
