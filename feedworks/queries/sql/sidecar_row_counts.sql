SELECT t.bundle, t.member, len(string_split(t.content, chr(10))) - 2 AS row_count,
       try_cast(regexp_extract(s.content, '^[\pZ\t-\r\x85]*([0-9]{1,18})[\pZ\t-\r\x85]*$', 1) AS BIGINT) AS expected_count,
       CASE WHEN s.member IS NULL THEN 'no_sidecar' WHEN expected_count IS NULL THEN 'bad_sidecar'
            WHEN expected_count = row_count THEN 'ok' ELSE 'mismatch' END AS status
FROM staged_files t LEFT JOIN staged_files s ON s.kind = t.kind AND s.bundle = t.bundle AND s.member = t.member || '.aud'
WHERE t.kind = 'snapshot' AND ends_with(t.member, '.txt')
