-- The rows that the run of 14 March writes on top of the earlier fact.
-- uses: event_load, earlier_fact, valid_manifests
SELECT * FROM event_load
WHERE transaction_dt NOT IN (SELECT transaction_dt FROM earlier_fact)
   OR transaction_dt IN (SELECT transaction_dt FROM valid_manifests WHERE arrived_ts >= TIMESTAMP '2024-03-09 13:00:00')
