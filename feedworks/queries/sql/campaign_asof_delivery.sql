-- uses: listed_events
SELECT event_dt AS transaction_dt, line_item_id AS campaign_id, effective_ts IS NOT NULL AS has_version,
       insertion_order_cd, sum(is_imp)::BIGINT AS impressions, sum(is_click)::BIGINT AS clicks
FROM (
    SELECT e.*, effective_ts, insertion_order_cd
    FROM (SELECT *, row_number() OVER () AS event_no FROM listed_events) e
    LEFT JOIN campaign_history ON campaign_id = line_item_id AND effective_ts <= event_ts AND event_ts < discontinue_ts
    QUALIFY row_number() OVER (PARTITION BY event_no ORDER BY effective_ts DESC, insertion_order_cd DESC NULLS LAST) = 1
)
GROUP BY ALL
