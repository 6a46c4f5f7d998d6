-- uses: valid_manifests
SELECT l.path[11:] AS manifest_name, m.feed, m.transaction_dt, m.transaction_hour, m.stamp,
       CASE WHEN m.feed IS NULL THEN NULL WHEN EXISTS (
           SELECT 1 FROM valid_manifests o
           WHERE o.feed = m.feed AND o.transaction_dt = m.transaction_dt AND o.transaction_hour = m.transaction_hour
             AND (o.stamp > m.stamp OR o.stamp = m.stamp AND o.manifest_name < m.manifest_name)
       ) THEN 'Y' ELSE 'N' END AS duplicate_manifest_ind,
       CASE WHEN m.feed IS NOT NULL THEN 'N' END AS processed_flag
FROM landing_files l LEFT JOIN valid_manifests m ON l.path = 'manifests/' || m.manifest_name
WHERE starts_with(l.path, 'manifests/')
