-- uses: valid_manifests, staged_lines
SELECT transaction_dt, coalesce(sum(imps), 0)::BIGINT AS outside_impression_count, count(imps) AS report_lines,
       count(imps) > 0 AS has_report
FROM (SELECT DISTINCT transaction_dt FROM valid_manifests)
LEFT JOIN (
    SELECT f[1] AS day_text, try_cast(f[2] AS BIGINT) AS imps
    FROM staged_lines
    WHERE kind = 'report' AND member = 'totals.csv' AND len(f) = 3 AND regexp_full_match(f[2], '[+-]?[0-9]+')
) ON day_text = transaction_dt::VARCHAR
GROUP BY ALL
