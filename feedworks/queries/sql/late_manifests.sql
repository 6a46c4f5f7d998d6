-- uses: valid_manifests, manifest_ledger
SELECT manifest_name, m.transaction_dt, m.arrived_ts::DATE AS arrived_dt,
       (m.arrived_ts::DATE - m.transaction_dt)::INTEGER AS days_late,
       EXISTS (
           SELECT 1 FROM valid_manifests o
           WHERE o.feed = m.feed AND o.transaction_dt = m.transaction_dt AND o.transaction_hour = m.transaction_hour
             AND o.arrived_ts < m.arrived_ts
       ) AS is_resend,
       duplicate_manifest_ind
FROM valid_manifests m JOIN manifest_ledger USING (manifest_name)
WHERE m.transaction_dt < m.arrived_ts::DATE - 1
