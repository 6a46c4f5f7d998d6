-- uses: event_load
SELECT kv_ecy_start_city_value, kv_aac_end_city_value, count(*) AS fact_rows, sum(impressions)::BIGINT AS impressions,
       min(transaction_dt) AS first_dt, max(transaction_dt) AS last_dt
FROM event_load
WHERE length(kv_ecy_start_city_value) > 3 OR length(kv_aac_end_city_value) > 3
GROUP BY ALL
