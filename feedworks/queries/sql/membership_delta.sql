-- uses: rule_matches
WITH steps AS (
    SELECT snapshot_dt AS later_dt, lag(snapshot_dt) OVER (ORDER BY snapshot_dt) AS earlier_dt
    FROM (SELECT DISTINCT snapshot_dt FROM agency_master)
    QUALIFY earlier_dt IS NOT NULL
), later AS (
    SELECT m.* FROM rule_matches m JOIN steps ON snapshot_dt = later_dt
), earlier AS (
    SELECT m.* REPLACE (later_dt AS snapshot_dt) FROM rule_matches m JOIN steps ON m.snapshot_dt = earlier_dt
)
SELECT snapshot_dt, file_id, line_id, agency_cd, change, customer_id, scope, vendor_type_cd, vendor_cd, action_cd
FROM (
    SELECT *, 'add' AS change FROM (FROM later EXCEPT FROM earlier)
    UNION ALL
    SELECT *, 'delete' FROM (FROM earlier EXCEPT FROM later)
)
