-- The rule that decides each agency and vendor, under the masters of 13 and 14 March.
-- uses: rule_matches
SELECT * FROM rule_matches
WHERE snapshot_dt IN (DATE '2024-03-13', DATE '2024-03-14')
QUALIFY row_number() OVER (
    PARTITION BY snapshot_dt, customer_id, agency_cd, vendor_type_cd, vendor_cd ORDER BY file_id DESC, line_id DESC) = 1
