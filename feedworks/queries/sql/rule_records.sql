-- The records of the validly named rule files: their fields as written, and trimmed. The header has line_id 0.
-- Text is cut into tokens, each a field with the comma or line end after it.
-- uses: rule_file_names
WITH tokenized AS (
    SELECT bundle, member, regexp_extract_all(content || chr(10), '(?:"(?:[^"]|"")*"?)?[^,\n]*[,\n]') AS tokens
    FROM staged_files JOIN rule_file_names USING (bundle, member)
    WHERE name_status = 'valid'
), tokens AS (
    SELECT *, regexp_replace(token, '(,|\r?\n)$', '') AS field,
           count(*) FILTER (ends_with(token, chr(10))) OVER (
               PARTITION BY bundle, member ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS record_no
    FROM (SELECT bundle, member, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place FROM tokenized)
), records AS (
    SELECT bundle, member, row_number() OVER (PARTITION BY bundle, member ORDER BY record_no) - 1 AS line_id,
           list(CASE WHEN starts_with(field, '"')
                THEN replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"')
                    || regexp_replace(field, '^"(?:[^"]|"")*"?', '')
                ELSE field END ORDER BY place) AS f
    FROM tokens
    GROUP BY bundle, member, record_no
    HAVING count(*) > 1 OR max(field) <> ''
)
SELECT *, [regexp_replace(v, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') FOR v IN f] AS trimmed FROM records
