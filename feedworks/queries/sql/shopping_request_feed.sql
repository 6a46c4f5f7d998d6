-- uses: included_requests, landing_lines, carrier_settings
SELECT shop_dt, carrier_cd, origin, destination, count(*) AS requests, count(*) FILTER (is_robotic) AS robotic_requests,
       count(DISTINCT agency_cd) AS agencies
FROM included_requests
JOIN (
    SELECT DISTINCT f[1] AS carrier_cd, f[2] AS origin, f[3] AS destination
    FROM landing_lines
    WHERE path = 'lookups/carrier_markets.csv' AND len(f) = 3 AND f[1] IS NOT NULL
) USING (origin, destination)
WHERE is_robotic IS NOT TRUE OR carrier_cd IN (SELECT carrier_cd FROM carrier_settings WHERE wants_robotic)
GROUP BY ALL
