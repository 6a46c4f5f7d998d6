-- uses: rule_file_names, rule_records, rule_header_errors, rule_row_errors, rule_reference_errors
WITH counted AS (
    SELECT bundle, member, member_no, name_status,
           count(*) FILTER (what = 'record') AS records, count(*) FILTER (what = 'format') AS format_errors,
           count(*) FILTER (what = 'lookup') AS lookup_errors
    FROM rule_file_names
    JOIN staged_files USING (bundle, member)
    LEFT JOIN (
        SELECT bundle, member, 'record' AS what FROM rule_records
        UNION ALL SELECT bundle, member, 'format' FROM rule_header_errors
        UNION ALL SELECT bundle, member, 'format' FROM rule_row_errors
        UNION ALL SELECT bundle, member, 'lookup' FROM rule_reference_errors
    ) USING (bundle, member)
    GROUP BY ALL
), checked AS (
    SELECT *, CASE WHEN name_status <> 'valid' THEN name_status WHEN records = 0 THEN 'empty'
                   WHEN records = 1 THEN 'no_data' WHEN format_errors > 0 THEN 'bad_format'
                   WHEN lookup_errors > 0 THEN 'bad_reference' ELSE 'accepted' END AS verdict
    FROM counted
)
SELECT bundle, member, verdict, format_errors + lookup_errors AS error_count,
       CASE WHEN name_status = 'valid' THEN greatest(records - 1, 0) END AS data_rows,
       CASE WHEN verdict = 'accepted' THEN (SELECT coalesce(max(file_id), 0) FROM optin_rules)
           + row_number() OVER (PARTITION BY verdict ORDER BY bundle, member_no, member) END AS file_id
FROM checked
