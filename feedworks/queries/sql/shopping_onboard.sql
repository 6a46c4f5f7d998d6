-- uses: landing_lines
WITH layouts(table_name, names, types) AS (
    VALUES ('carrier_config',
            ['carrier_cd', 'included_robotic_flag', 'send_data_start_dt', 'send_data_end_dt', 'mi_flag',
             'request_extract_ind', 'response_extract_ind', 'load_ts'],
            ['string', 'boolean', 'date', 'date', 'boolean', 'boolean', 'boolean', 'timestamp']),
           ('fare_categories', ['group_subgroup', 'category_set'], ['string', 'string']),
           ('group_prefixes', ['groupprefix', 'groupname'], ['string', 'string']),
           ('subgroup_prefixes', ['subgroupprefix', 'subgroup'], ['string', 'string']),
           ('carrier_markets', ['carrier_cd', 'origin', 'destination'], []),
           ('fare_features', ['feature_code', 'feature_name', 'chargeable', 'list_price', 'display_rank', 'valid_from'], []),
           ('country_regions', ['country_cd', 'region_cd', 'country_name'], [])
), cells AS (
    SELECT table_name, line_no, unnest(names) AS column_name, unnest(types) AS declared, unnest(f) AS v
    FROM (SELECT *, row_number() OVER () AS line_no FROM landing_lines)
    JOIN layouts ON path = 'lookups/' || table_name || '.csv' AND len(f) = len(names)
), good_cells AS (
    SELECT *, CASE WHEN regexp_full_match(v, '[+-]?\d+') AND try_cast(v AS BIGINT) IS NOT NULL THEN 'bigint'
                   WHEN regexp_full_match(v, '[+-]?(\d+\.?\d*|\.\d+)') THEN 'double'
                   WHEN v IN ('true', 'false') THEN 'boolean' WHEN try_cast(v AS DATE)::VARCHAR = v THEN 'date'
                   WHEN try_strptime(v, '%Y-%m-%d %H:%M:%S')::VARCHAR = v THEN 'timestamp'
                   WHEN v IS NOT NULL THEN 'string' END AS looks_like
    FROM cells
    QUALIFY count(*) FILTER (declared NOT IN ('string', looks_like)) OVER (PARTITION BY line_no) = 0
)
SELECT table_name, column_name,
       coalesce(l.declared, CASE string_agg(DISTINCT looks_like, ' ' ORDER BY looks_like)
           WHEN 'bigint' THEN 'bigint' WHEN 'double' THEN 'double' WHEN 'bigint double' THEN 'double'
           WHEN 'boolean' THEN 'boolean' WHEN 'date' THEN 'date' ELSE 'string' END) AS column_type,
       count(line_no) AS rows_loaded, count(line_no) - count(v) AS null_count,
       CASE column_type WHEN 'bigint' THEN count(DISTINCT try_cast(v AS BIGINT))
           WHEN 'double' THEN count(DISTINCT try_cast(v AS DOUBLE)) ELSE count(DISTINCT v) END AS distinct_count
FROM (SELECT table_name, unnest(names) AS column_name, unnest(types) AS declared FROM layouts) l
SEMI JOIN landing_files ON path = 'lookups/' || table_name || '.csv'
LEFT JOIN good_cells USING (table_name, column_name)
GROUP BY table_name, column_name, l.declared
