-- uses: dimension_history_load
SELECT source_cd, dimension, count(*) FILTER (NOT expired) AS rows_kept, count(*) FILTER (expired) AS rows_purged,
       min(discontinue_ts) FILTER (NOT expired) AS oldest_kept_end
FROM (
    SELECT *, dimension IN ('site', 'categories', 'searchterm_targeting_vars') AND discontinue_ts < '2021-02-28 00:00:00'
        AS expired
    FROM dimension_history_load
)
GROUP BY ALL
