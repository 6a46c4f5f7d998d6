-- uses: rule_records
WITH data_rows AS (
    FROM rule_records WHERE line_id > 0
), cells AS (
    SELECT bundle, member, line_id, n, trimmed[n] AS v, [3, 2, 4, 3, 2, 1][n] AS size,
           ['[[:alpha:]]+', '[[:alpha:]]+|\*\*', '[[:alnum:]]+', '[[:alpha:]]+', '[[:alnum:]]+', '[ADad]'][n] AS pattern
    FROM (SELECT *, unnest([1, 2, 3, 4, 5, 6]) AS n FROM data_rows)
)
SELECT bundle, member, line_id, 0 AS field_no, 'field_count' AS error_cd FROM data_rows WHERE len(f) <> 6
UNION ALL
SELECT bundle, member, line_id, 0, 'delimiter' FROM data_rows WHERE len(f) <> 6 AND length(trimmed[1]) > 3
UNION ALL
SELECT bundle, member, line_id, n, 'blank' FROM cells WHERE v = ''
UNION ALL
SELECT bundle, member, line_id, n, 'length' FROM cells WHERE length(v) <> size AND v <> if(n = 3, '**', '')
UNION ALL
SELECT bundle, member, line_id, n, 'pattern' FROM cells WHERE length(v) = size AND NOT regexp_full_match(v, pattern)
