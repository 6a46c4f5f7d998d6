-- uses: landing_lines
SELECT f[1] AS reseller_name, try_strptime(f[2], '%Y-%m-%d %H:%M:%S') AS job_run_ts, f[3] AS file_name,
       try_cast(f[4] AS BIGINT) AS row_count
FROM landing_lines
WHERE path = 'history/extract_audit.csv' AND len(f) = 4 AND job_run_ts::VARCHAR IS NOT DISTINCT FROM f[2]
  AND (f[4] IS NULL OR regexp_full_match(f[4], '[+-]?[0-9]+') AND row_count IS NOT NULL)
