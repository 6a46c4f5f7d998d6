-- uses: listed_events
SELECT date_trunc('hour', event_ts) AS hour_start, line_item_id AS campaign_id, count(*) AS event_rows,
       sum(is_imp)::BIGINT AS impressions, sum(is_click)::BIGINT AS clicks
FROM listed_events
GROUP BY ALL
