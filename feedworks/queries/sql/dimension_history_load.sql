-- uses: staged_lines
SELECT bundle AS source_cd, dimension, array_to_string(f[:key_size], '|^') AS business_key,
       coalesce(array_to_string(f[key_size + 1:field_count], '|^'), '') AS attributes,
       f[-2] AS effective_ts, f[-1] AS discontinue_ts
FROM staged_lines
JOIN (VALUES ('advertiser', 1, 3), ('campaign', 1, 4), ('campaign_targeting', 5, 5), ('categories', 1, 4),
             ('creative', 5, 7), ('insertion_order', 1, 4), ('searchterm_targeting_vars', 1, 2), ('site', 1, 3)
) shapes(dimension, key_size, field_count) ON member = dimension || '.txt'
WHERE kind = 'history' AND len(f) = field_count + 2
  AND try_strptime(f[-2], '%Y-%m-%d %H:%M:%S')::VARCHAR = f[-2] AND try_strptime(f[-1], '%Y-%m-%d %H:%M:%S')::VARCHAR = f[-1]
