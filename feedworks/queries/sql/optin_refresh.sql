-- uses: rule_decisions, last_action_wins, vendor_threshold
SELECT customer_id, agency_cd, vendor_type_cd, vendor_cd, n.file_id, n.line_id,
       CASE WHEN o.file_id IS NULL THEN 'added' WHEN n.file_id IS NULL THEN 'removed' ELSE 'kept' END AS change,
       customer_id IN (SELECT customer_id FROM vendor_threshold) AS extract_blocked
FROM last_action_wins n
FULL JOIN (FROM rule_decisions WHERE snapshot_dt = DATE '2024-03-13' AND action_cd = 'A') o
    USING (customer_id, agency_cd, vendor_type_cd, vendor_cd)
