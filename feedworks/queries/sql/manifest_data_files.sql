-- uses: manifest_ledger, manifest_listings
SELECT manifest_name, file_path, feed, transaction_dt, path IS NOT NULL AS present
FROM manifest_ledger LEFT JOIN manifest_listings USING (manifest_name) LEFT JOIN landing_files ON path = file_path
WHERE duplicate_manifest_ind = 'N'
