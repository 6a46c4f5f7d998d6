-- uses: agency_profiles
SELECT run_dt, r.source_name, count(loaded_dt) AS recent_rows, if(count(loaded_dt) = 0, 'warning', 'ok') AS status
FROM (SELECT DATE '2024-03-03' + n::INTEGER AS run_dt, unnest(['master', 'profiles']) AS source_name FROM range(14) t(n)) r
LEFT JOIN (
    SELECT 'master' AS source_name, record_load_ts::DATE AS loaded_dt FROM agency_master
    UNION ALL SELECT 'profiles', ingest_ts::DATE FROM agency_profiles
) s ON s.source_name = r.source_name AND loaded_dt > run_dt - 2 AND loaded_dt <= run_dt
GROUP BY ALL
