-- uses: manifest_ledger
SELECT feed, transaction_dt, transaction_hour, manifest_name, stamp,
       count(*) OVER (PARTITION BY feed, transaction_dt, transaction_hour) AS versions
FROM manifest_ledger
QUALIFY duplicate_manifest_ind = 'N'
