SELECT DISTINCT coalesce(insertion_order_name, '') AS insertion_order_name, owning_advertiser_cd, reseller_name,
       campaign_id, campaign_name
FROM order_history o JOIN campaign_history c USING (insertion_order_cd)
WHERE reseller_name = 'Velmora Media'
  AND o.discontinue_ts::DATE = DATE '9999-12-31' AND c.discontinue_ts::DATE = DATE '9999-12-31'
