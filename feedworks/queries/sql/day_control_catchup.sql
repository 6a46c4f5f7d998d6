-- The newest date seen is never taken, so it is also the newest pending one.
-- uses: valid_manifests
WITH runs AS (
    SELECT started, (SELECT max(transaction_dt) FROM valid_manifests WHERE arrived_ts < started) AS newest_dt
    FROM generate_series(TIMESTAMP '2024-03-01 13:00:00', TIMESTAMP '2024-03-14 13:00:00', INTERVAL 1 DAY) t(started)
), taken AS (
    SELECT manifest_name, feed, transaction_dt, transaction_hour, min(started)::DATE AS run_dt
    FROM valid_manifests JOIN runs ON arrived_ts < started AND transaction_dt < newest_dt
    GROUP BY ALL
), turns AS (
    SELECT run_dt, transaction_dt, row_number() OVER (PARTITION BY run_dt ORDER BY transaction_dt DESC)::INTEGER AS turn,
           count(DISTINCT (feed, transaction_hour))::INTEGER AS feed_hours,
           CASE WHEN count(DISTINCT (feed, transaction_hour)) = 48 THEN 'complete'
                WHEN row_number() OVER (PARTITION BY transaction_dt ORDER BY run_dt) > 1 THEN 'restatement'
                ELSE 'short' END AS status
    FROM taken
    GROUP BY run_dt, transaction_dt
)
SELECT *, CASE status WHEN 'restatement' THEN 'Y' ELSE 'N' END AS historical_file_flag FROM turns
