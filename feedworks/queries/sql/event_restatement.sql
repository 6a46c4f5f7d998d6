-- uses: earlier_fact, restated_rows
SELECT 'fact' AS store, * FROM restated_rows
UNION ALL
SELECT CASE WHEN transaction_dt IN (SELECT transaction_dt FROM restated_rows) THEN 'archive' ELSE 'fact' END, *
FROM earlier_fact
