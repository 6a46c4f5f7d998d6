-- The manifests whose name gives a feed, a real date and hour, and a stamp.
SELECT manifest_name, parts[1] AS feed, try_strptime(parts[3][:8], '%Y%m%d')::DATE AS transaction_dt,
       try_cast(parts[3][9:] AS INTEGER) AS transaction_hour, try_cast(parts[4][:14] AS BIGINT) AS stamp,
       arrived_ts, content
FROM (SELECT path[11:] AS manifest_name, string_split(path[11:], '-') AS parts, * FROM landing_files)
WHERE regexp_full_match(path, 'manifests/(standard_feed|auction_kv_labels_feed)-[0-9]+-[0-9]{10}-[0-9]{14}\.json')
  AND year(transaction_dt) >= 1 AND transaction_hour < 24
