-- uses: rule_records, rule_header_errors, rule_row_errors, rule_file_names
SELECT bundle, member, line_id, f[1] AS region_cd, f[2] AS country_cd, f[3] AS agency_cd, f[4] AS vendor_type_cd,
       f[5] AS vendor_cd, f[6] AS action_cd, array_to_string(f, ',') AS line_txt, file_name
FROM rule_records
JOIN rule_file_names USING (bundle, member)
ANTI JOIN rule_header_errors USING (bundle, member)
ANTI JOIN rule_row_errors USING (bundle, member)
WHERE line_id > 0
