SELECT DISTINCT campaign_id, campaign_name, insertion_order_cd, owning_advertiser_cd, reseller_name,
       strftime(greatest(c.effective_ts, o.effective_ts), '%Y-%m-%d %H:%M:%S') AS valid_from,
       strftime(least(c.discontinue_ts, o.discontinue_ts), '%Y-%m-%d %H:%M:%S') AS valid_to
FROM campaign_history c JOIN order_history o USING (insertion_order_cd)
WHERE c.effective_ts < c.discontinue_ts AND o.effective_ts < o.discontinue_ts
  AND c.effective_ts < o.discontinue_ts AND o.effective_ts < c.discontinue_ts
