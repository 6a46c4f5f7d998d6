-- Every key of a source in every accepted snapshot of that source; attributes are null where it is absent.
-- uses: snapshot_rows, snapshot_validation
SELECT source_cd, dimension, business_key, stamp, strptime(stamp::VARCHAR, '%Y%m%d%H%M%S')::VARCHAR AS stamp_text,
       attributes, lag(attributes) OVER by_stamp AS previous_attributes, lead(stamp) OVER by_stamp AS next_stamp,
       attributes IS NULL AND lag(attributes) OVER by_stamp IS NOT NULL AND lead(attributes) OVER by_stamp IS NOT NULL
           AND dimension NOT IN ('site', 'categories') AS is_false_absence
FROM (SELECT DISTINCT source_cd, dimension, business_key FROM snapshot_rows)
JOIN (SELECT source_cd, stamp FROM snapshot_validation WHERE verdict = 'accepted') USING (source_cd)
LEFT JOIN snapshot_rows USING (source_cd, dimension, business_key, stamp)
WINDOW by_stamp AS (PARTITION BY source_cd, dimension, business_key ORDER BY stamp)
