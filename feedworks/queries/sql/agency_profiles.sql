-- The lines of the profile files. A time that is not real is null.
-- uses: staged_lines
SELECT nullif(f[1], '') AS agency_cd, nullif(f[2], '') AS agency_name, nullif(f[3], '') AS country_cd,
       CASE WHEN try_strptime(f[4], '%Y-%m-%d %H:%M:%S')::VARCHAR = f[4] THEN try_cast(f[4] AS TIMESTAMP) END AS ingest_ts
FROM staged_lines
WHERE kind = 'profiles' AND member = 'profiles.csv' AND len(f) = 4
