-- uses: event_restatement, reseller_campaigns
SELECT transaction_dt, campaign_id, pcc,
       CASE WHEN min(store) = 'fact' THEN 'added' WHEN max(store) = 'archive' THEN 'removed' ELSE 'changed' END AS change,
       coalesce(sum(impressions) FILTER (store = 'archive'), 0)::BIGINT AS old_impressions,
       coalesce(sum(impressions) FILTER (store = 'fact'), 0)::BIGINT AS new_impressions,
       coalesce(sum(clicks) FILTER (store = 'archive'), 0)::BIGINT AS old_clicks,
       coalesce(sum(clicks) FILTER (store = 'fact'), 0)::BIGINT AS new_clicks,
       campaign_id IN (SELECT campaign_id FROM reseller_campaigns) AS affects_reseller
FROM event_restatement
WHERE transaction_dt IN (SELECT transaction_dt FROM event_restatement WHERE store = 'archive')
GROUP BY transaction_dt, campaign_id, pcc
HAVING old_impressions <> new_impressions OR old_clicks <> new_clicks
