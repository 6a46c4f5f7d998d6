-- The input files of each day, as the run of 9 March and the run of 14 March see them.
-- uses: valid_manifests, manifest_listings
WITH seen AS (
    SELECT *, transaction_dt < max(transaction_dt) OVER (PARTITION BY load_dt) AS is_due
    FROM valid_manifests
    JOIN (VALUES (DATE '2024-03-09', TIMESTAMP '2024-03-09 13:00:00'), (DATE '2024-03-14', TIMESTAMP 'infinity'))
        runs(load_dt, cutoff) ON arrived_ts < cutoff
    QUALIFY row_number() OVER (
        PARTITION BY load_dt, feed, transaction_dt, transaction_hour ORDER BY stamp DESC, manifest_name) = 1
)
SELECT DISTINCT load_dt, transaction_dt, is_due, feed, file_path
FROM seen JOIN manifest_listings USING (manifest_name) JOIN landing_files l ON path = file_path AND l.arrived_ts < cutoff
QUALIFY count(DISTINCT feed) OVER (PARTITION BY load_dt, transaction_dt) = 2
