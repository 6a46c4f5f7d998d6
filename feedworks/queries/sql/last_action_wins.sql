-- uses: rule_decisions
SELECT customer_id, agency_cd, vendor_type_cd, vendor_cd, file_id, line_id
FROM rule_decisions
WHERE snapshot_dt = DATE '2024-03-14' AND action_cd = 'A'
