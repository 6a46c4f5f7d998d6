-- uses: event_load
SELECT transaction_dt, sum(n)::BIGINT AS fact_rows, count(*) FILTER (n > 1) AS duplicate_groups,
       coalesce(sum(n) FILTER (n > 1), 0)::BIGINT AS duplicate_rows
FROM (SELECT * EXCLUDE (impressions, clicks), count(*) AS n FROM event_load GROUP BY ALL)
GROUP BY ALL
