-- uses: load_audit
WITH latest AS (
    SELECT transaction_dt, outside_impression_count AS outside, target_impression_count AS loaded
    FROM load_audit
    QUALIFY load_dt = max(load_dt) OVER (PARTITION BY transaction_dt)
)
SELECT r.transaction_dt AS report_dt, days_back, r.transaction_dt - days_back AS compared_dt,
       coalesce(c.outside, 0) AS outside_impressions, coalesce(c.loaded, 0) AS loaded_impressions,
       coalesce(c.outside - c.loaded, 0) AS difference, c.transaction_dt IS NOT NULL AS has_audit,
       CASE WHEN r.outside = r.loaded THEN 'SUCCESS' ELSE 'WARNING' END AS status
FROM (SELECT *, unnest([0, 1, 7]) AS days_back FROM latest) r
LEFT JOIN latest c ON c.transaction_dt = r.transaction_dt - days_back
