-- uses: earlier_fact, rebuilt_days
SELECT transaction_dt, count(*) AS row_count, sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks,
       load_dt, lag(count(*), 1, 0) OVER (PARTITION BY transaction_dt ORDER BY load_dt) AS rows_removed
FROM (
    SELECT * FROM earlier_fact
    UNION ALL
    SELECT * EXCLUDE (is_due) FROM rebuilt_days
    WHERE load_dt = DATE '2024-03-14' AND transaction_dt IN ('2024-03-02', '2024-03-03', '2024-03-07', '2024-03-11')
)
GROUP BY transaction_dt, load_dt
QUALIFY load_dt = max(load_dt) OVER (PARTITION BY transaction_dt)
