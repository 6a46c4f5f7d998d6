-- uses: event_load
SELECT page_cd, transaction_dt, count(*) AS fact_rows, sum(impressions)::BIGINT AS impressions
FROM event_load
WHERE action_cd = 'OTH'
GROUP BY page_cd, transaction_dt
QUALIFY transaction_dt = min(transaction_dt) OVER (PARTITION BY page_cd)
