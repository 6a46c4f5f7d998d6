-- Every cleaned rule with every agency that it covers, on every date of the agency master.
SELECT DISTINCT snapshot_dt, file_id, line_id, m.agency_cd, r.customer_id, c[4] AS vendor_type_cd, c[5] AS vendor_cd,
       c[6] AS action_cd, CASE WHEN c[3] <> '**' THEN 'agency' WHEN c[2] <> '**' THEN 'country' ELSE 'region' END AS scope
FROM (
    SELECT file_id, line_id, customer_id,
           [upper(regexp_replace(code, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'))
            FOR code IN [region_cd, country_cd, agency_cd, vendor_type_cd, vendor_cd, action_cd]] AS c
    FROM optin_rules
) r
JOIN agency_master m ON m.customer_id = r.customer_id AND m.region_cd = c[1]
    AND c[2] IN ('**', m.country_cd) AND c[3] IN ('**', m.agency_cd)
WHERE c[6] IN ('A', 'D')
