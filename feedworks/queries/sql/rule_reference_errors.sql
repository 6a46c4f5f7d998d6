-- uses: stage_rule_lines, rule_records, optin_static_load
WITH rules AS (
    SELECT bundle, member, line_id, string_split(bundle, '_')[2] AS customer, upper(file_name[:4]) AS owner_code,
           upper(trimmed[1]) AS area, upper(trimmed[2]) AS country, upper(trimmed[3]) AS agency, upper(trimmed[4]) AS vendor_type
    FROM stage_rule_lines JOIN rule_records USING (bundle, member, line_id)
), agencies AS (
    FROM agency_master WHERE snapshot_dt = DATE '2024-03-14'
)
SELECT DISTINCT bundle, member, 0::BIGINT AS line_id, 'owner' AS error_cd
FROM rules ANTI JOIN optin_static_load ON table_name = 'customer_owner' AND customer_name = customer AND entry = owner_code
UNION ALL
SELECT bundle, member, line_id, 'region'
FROM rules ANTI JOIN optin_static_load ON table_name = 'customer_region' AND customer_name = customer AND entry = area
UNION ALL
SELECT bundle, member, line_id, 'vendor_type'
FROM rules ANTI JOIN optin_static_load ON table_name = 'vendor_type' AND customer_name = customer AND entry = vendor_type
UNION ALL
SELECT bundle, member, line_id, 'country'
FROM rules ANTI JOIN agencies ON customer_name = customer AND region_cd = area AND country_cd = country
WHERE country <> '**'
UNION ALL
SELECT bundle, member, line_id, 'agency'
FROM rules
ANTI JOIN agencies ON customer_name = customer AND region_cd = area AND agency_cd = agency AND country IN ('**', country_cd)
WHERE agency <> '**'
