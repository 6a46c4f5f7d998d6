-- Each request once, without those of excluded agencies.
-- uses: landing_lines
SELECT DISTINCT *, shop_dttm::DATE AS shop_dt
FROM shop_requests ANTI JOIN landing_lines ON path = 'lookups/excluded_agencies.csv' AND len(f) = 1 AND f[1] = agency_cd
