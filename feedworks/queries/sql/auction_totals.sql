-- uses: dated_events
SELECT auction_id_64, event_dt AS transaction_dt, tag_id, line_item_id AS campaign_id, creative_id,
       sum(is_imp)::BIGINT AS impressions, sum(is_click)::BIGINT AS clicks
FROM dated_events
WHERE is_complete
GROUP BY ALL
