WITH keyed AS (
    SELECT 'campaign' AS dimension, campaign_id::VARCHAR AS business_key, effective_ts, discontinue_ts
    FROM (SELECT DISTINCT * FROM campaign_history)
    UNION ALL
    SELECT 'insertion_order', insertion_order_cd, effective_ts, discontinue_ts FROM (SELECT DISTINCT * FROM order_history)
), compared AS (
    SELECT *, max(discontinue_ts) OVER (
        PARTITION BY dimension, business_key, proper ORDER BY effective_ts, discontinue_ts
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_end
    FROM (SELECT *, coalesce(discontinue_ts > effective_ts, false) AS proper FROM keyed)
)
SELECT dimension, business_key, count(*) AS versions,
       count(*) FILTER (discontinue_ts::DATE = DATE '9999-12-31') AS open_rows,
       count(*) FILTER (NOT proper) AS bad_intervals,
       count(*) FILTER (proper AND effective_ts < latest_end) AS overlap_count,
       count(*) FILTER (proper AND effective_ts > latest_end) AS gap_count
FROM compared
GROUP BY ALL
HAVING open_rows > 1 OR bad_intervals + overlap_count + gap_count > 0
