-- uses: fare_index, landing_lines
WITH pairs AS (
    SELECT path, f[1] AS k, f[2] AS v FROM landing_lines WHERE len(f) = 2 AND f[2] IS NOT NULL
), codes AS (
    SELECT request_id, shop_dttm::DATE AS shop_dt, carrier_cd, unnest(feature_codes) AS code
    FROM shop_responses
    WHERE fare > 0
), reached AS (
    SELECT DISTINCT code, c.v AS category_set
    FROM (SELECT DISTINCT code FROM codes)
    JOIN pairs g ON g.path = 'lookups/group_prefixes.csv' AND g.k = code[1:2]
    JOIN pairs s ON s.path = 'lookups/subgroup_prefixes.csv' AND s.k = code[3:4]
    JOIN pairs c ON c.path = 'lookups/fare_categories.csv' AND c.k = g.v || '_' || s.v
)
SELECT request_id, shop_dt, carrier_cd, count(DISTINCT code)::INTEGER AS feature_count,
       (count(DISTINCT code) FILTER (category_set IS NULL))::INTEGER AS unmapped_count,
       coalesce(string_agg(DISTINCT category_set, ',' ORDER BY category_set), '') AS category_sets
FROM fare_index LEFT JOIN codes USING (request_id, shop_dt, carrier_cd) LEFT JOIN reached USING (code)
GROUP BY ALL
