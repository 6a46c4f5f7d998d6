-- uses: manifest_ledger
SELECT transaction_dt, len(slots)::INTEGER AS feed_hours, superseded,
       coalesce(array_to_string([slot FOR slot IN all_slots IF NOT list_contains(slots, slot)], ','), '') AS missing,
       CASE WHEN age = 0 THEN 'open' WHEN len(slots) = 48 THEN 'complete' ELSE 'short' END AS status,
       nullif(age, 0)::INTEGER AS load_order
FROM (
    SELECT transaction_dt, list(DISTINCT printf('%s:%02d', feed, transaction_hour)) AS slots,
           count(*) FILTER (duplicate_manifest_ind = 'Y') AS superseded,
           row_number() OVER (ORDER BY transaction_dt DESC) - 1 AS age,
           [printf('auction_kv_labels_feed:%02d', h) FOR h IN range(24)]
               || [printf('standard_feed:%02d', h) FOR h IN range(24)] AS all_slots
    FROM manifest_ledger
    WHERE feed IS NOT NULL
    GROUP BY transaction_dt
)
