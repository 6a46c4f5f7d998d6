-- The reseller's impressions and clicks per date, agency and campaign.
-- uses: event_load, reseller_campaigns
SELECT transaction_dt, pcc, campaign_id, sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks,
       strftime(transaction_dt + 2, 'PCC_IMPRESSIONS_%Y%m%d-0300') AS file_name
FROM event_load SEMI JOIN reseller_campaigns USING (campaign_id)
GROUP BY ALL
