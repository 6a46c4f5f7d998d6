-- uses: event_load
WITH daily AS (
    SELECT transaction_dt, campaign_id, sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks
    FROM event_load
    GROUP BY ALL
)
SELECT d.*, d.clicks / nullif(d.impressions, 0) AS click_rate,
       sum(if(o.transaction_dt = d.transaction_dt - 1, o.impressions, 0))::BIGINT AS impressions_day_before,
       sum(if(o.transaction_dt = d.transaction_dt - 7, o.impressions, 0))::BIGINT AS impressions_week_before,
       sum(o.impressions)::BIGINT AS impressions_to_date
FROM daily d JOIN daily o ON o.campaign_id = d.campaign_id AND o.transaction_dt <= d.transaction_dt
GROUP BY ALL
