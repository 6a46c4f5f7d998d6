-- uses: dated_events, load_files, event_load
WITH files AS (
    SELECT file_path, list(transaction_dt) AS days
    FROM load_files
    WHERE load_dt = DATE '2024-03-14' AND is_due AND feed = 'standard_feed'
    GROUP BY ALL
), fates AS (
    SELECT event_dt, coalesce(is_imp, 0) AS n,
           CASE WHEN days IS NULL THEN 1 WHEN NOT is_complete THEN 2 WHEN NOT list_contains(days, event_dt) THEN 3
                WHEN NOT EXISTS (SELECT 1 FROM placements WHERE placement_id = tag_id) THEN 4 ELSE 5 END AS fate
    FROM dated_events LEFT JOIN files USING (file_path)
), sums AS (
    SELECT event_dt, sum(n)::BIGINT AS delivered, sum(if(fate = 1, n, 0))::BIGINT AS not_selected,
           sum(if(fate = 2, n, 0))::BIGINT AS incomplete, sum(if(fate = 3, n, 0))::BIGINT AS held_back,
           sum(if(fate = 4, n, 0))::BIGINT AS unknown_tag, sum(if(fate = 5, n, 0))::BIGINT AS counted,
           (SELECT coalesce(sum(impressions), 0) FROM event_load WHERE transaction_dt = event_dt)::BIGINT AS loaded
    FROM fates
    GROUP BY event_dt
)
SELECT *, loaded - counted AS overcounted FROM sums
