-- uses: rule_records
WITH headers AS (FROM rule_records WHERE line_id = 0)
SELECT bundle, member, 0 AS field_no, 'field_count' AS error_cd FROM headers WHERE len(f) <> 6
UNION ALL
SELECT bundle, member, 0, 'delimiter' FROM headers WHERE len(f) <> 6 AND length(trimmed[1]) > 11
UNION ALL
SELECT bundle, member, n, 'header_name'
FROM (SELECT *, unnest([1, 2, 3, 4, 5, 6]) AS n FROM headers)
WHERE lower(trimmed[n]) <> ['region_code', 'country_code', 'agency_code', 'vendor_type', 'vendor_code', 'action_code'][n]
