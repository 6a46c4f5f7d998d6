WITH bundles AS (
    SELECT regexp_replace(file_name, '\.tag$', '') AS bundle, split_part(file_name, '_', 1) AS source_cd,
           try_cast(split_part(file_name, '_', 3) AS BIGINT) AS stamp,
           try_strptime(split_part(file_name, '_', 3), '%Y%m%d%H%M%S')::DATE AS snapshot_dt,
           CASE WHEN count(*) = 2 THEN 'ready' WHEN max(file_name) LIKE '%.tag' THEN 'no_data' ELSE 'no_marker' END AS status
    FROM bundle_files
    WHERE regexp_full_match(file_name, '[^_]+_[^_]+_[0-9]{14}_REFERENCE\.tar\.gz(\.tag)?')
    GROUP BY ALL
), flagged AS (
    SELECT *, if(row_number() OVER (PARTITION BY source_cd, snapshot_dt ORDER BY stamp DESC, bundle) = 1, 'N', 'Y')
        AS duplicate_reference_ind
    FROM bundles
    WHERE year(snapshot_dt) >= 1
)
SELECT *, CASE WHEN duplicate_reference_ind = 'N'
    THEN row_number() OVER (PARTITION BY source_cd, duplicate_reference_ind ORDER BY stamp) END::INTEGER AS apply_order
FROM flagged
