-- uses: dated_events
SELECT tag_id, count(*) AS event_rows, coalesce(sum(is_imp), 0)::BIGINT AS impressions,
       min(event_dt) AS first_dt, max(event_dt) AS last_dt
FROM dated_events ANTI JOIN placements ON placement_id = tag_id
WHERE tag_id IS NOT NULL
GROUP BY ALL
