-- uses: agency_profiles
SELECT agency_cd, coalesce(m.agency_name, p.agency_name) AS agency_name, coalesce(m.country_cd, p.country_cd) AS country_cd,
       CASE WHEN p.agency_cd IS NULL THEN 'master' WHEN m.agency_cd IS NULL THEN 'profile' ELSE 'both' END AS found_in
FROM (
    SELECT DISTINCT ON (agency_cd) * FROM agency_master WHERE snapshot_dt = DATE '2024-03-14'
    ORDER BY agency_cd, record_load_ts DESC NULLS LAST, agency_name DESC NULLS LAST, country_cd DESC NULLS LAST
) m FULL JOIN (
    SELECT DISTINCT ON (agency_cd) * FROM agency_profiles WHERE agency_cd IS NOT NULL
    ORDER BY agency_cd, ingest_ts DESC NULLS LAST, agency_name DESC NULLS LAST, country_cd DESC NULLS LAST
) p USING (agency_cd)
