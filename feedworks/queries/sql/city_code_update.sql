-- uses: event_load, landing_lines
WITH fixes AS (
    SELECT f[1] AS city_value, min(f[2]) AS city_cd
    FROM landing_lines
    WHERE path = 'lookups/city_fixes.csv' AND len(f) = 2
    GROUP BY ALL
    HAVING count(DISTINCT f[2]) = 1
)
SELECT e.* REPLACE (coalesce(s.city_cd, segment_start_city_cd) AS segment_start_city_cd,
                    coalesce(t.city_cd, segment_end_city_cd) AS segment_end_city_cd)
FROM event_load e
LEFT JOIN fixes s ON s.city_value = segment_start_city_cd
LEFT JOIN fixes t ON t.city_value = segment_end_city_cd
