-- uses: valid_manifests, event_load, reseller_totals
WITH counted AS (
    SELECT transaction_dt,
           (SELECT count(*) FROM event_load f WHERE f.transaction_dt = d.transaction_dt) AS fact_rows,
           (SELECT count(*) FROM reseller_totals x WHERE x.transaction_dt = d.transaction_dt) AS extract_rows
    FROM (
        SELECT unnest(generate_series(min(transaction_dt), max(transaction_dt), INTERVAL 1 DAY))::DATE AS transaction_dt
        FROM valid_manifests
    ) d
)
SELECT *, CASE WHEN fact_rows = 0 THEN 'not_loaded' WHEN extract_rows = 0 THEN 'empty_extract' ELSE 'send' END AS verdict
FROM counted
