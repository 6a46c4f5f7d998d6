-- The good lines of the carrier configuration.
-- uses: landing_lines
SELECT f[1] AS carrier_cd, f[2] = 'true' AS wants_robotic, try_cast(f[3] AS DATE) AS start_dt,
       try_cast(f[4] AS DATE) AS end_dt, f[6] = 'true' AS wants_requests, f[7] = 'true' AS wants_responses
FROM landing_lines
WHERE path = 'lookups/carrier_config.csv' AND len(f) = 8
  AND len([flag FOR flag IN [f[2], f[5], f[6], f[7]] IF flag NOT IN ('true', 'false')]) = 0
  AND start_dt::VARCHAR IS NOT DISTINCT FROM f[3] AND end_dt::VARCHAR IS NOT DISTINCT FROM f[4]
  AND try_strptime(f[8], '%Y-%m-%d %H:%M:%S')::VARCHAR IS NOT DISTINCT FROM f[8]
