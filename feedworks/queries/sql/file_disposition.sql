-- uses: manifest_ledger, manifest_listings
WITH checked AS (
    SELECT manifest_name,
           CASE WHEN feed IS NULL THEN 'bad_name' WHEN duplicate_manifest_ind = 'Y' THEN 'superseded'
                WHEN transaction_dt = max(transaction_dt) OVER () THEN 'waiting' ELSE 'due' END AS disposition
    FROM manifest_ledger
), listed AS (
    SELECT file_path, arg_min(disposition, list_position(['due', 'waiting', 'superseded'], disposition)) AS disposition
    FROM manifest_listings JOIN checked USING (manifest_name)
    GROUP BY ALL
), files AS (
    SELECT 'manifests/' || manifest_name AS path, disposition FROM checked
    UNION ALL
    SELECT path, coalesce(disposition, 'unlisted')
    FROM landing_files LEFT JOIN listed ON file_path = path
    WHERE starts_with(path, 'feeds/')
)
SELECT path, disposition, count(file_path) AS row_count
FROM files LEFT JOIN (SELECT file_path FROM ad_events UNION ALL SELECT file_path FROM auction_labels) ON file_path = path
GROUP BY ALL
