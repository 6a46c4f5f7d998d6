-- uses: extract_audit_history_load, reseller_totals
SELECT *, coalesce(job_run_ts = max(job_run_ts) OVER (), false) AS is_latest
FROM (
    SELECT *, NULL::BIGINT AS impressions, NULL::BIGINT AS clicks FROM extract_audit_history_load
    UNION ALL
    SELECT 'Velmora Media', timezone('UTC', timezone('America/Chicago', transaction_dt + 2 + TIME '03:00:00')), file_name,
           count(*), sum(impressions)::BIGINT, sum(clicks)::BIGINT
    FROM reseller_totals
    GROUP BY transaction_dt, file_name
)
WHERE job_run_ts IS NULL OR job_run_ts >= TIMESTAMP '2023-12-16'
