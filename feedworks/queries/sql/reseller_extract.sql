-- uses: reseller_totals, reseller_campaigns, agency_directory
SELECT transaction_dt, pcc, campaign_id, campaign_name, insertion_order_name, owning_advertiser_cd, agency_name,
       country_cd, impressions, clicks, file_name
FROM reseller_totals
JOIN (
    SELECT DISTINCT ON (campaign_id) * FROM reseller_campaigns
    ORDER BY campaign_id, campaign_name DESC NULLS LAST, insertion_order_name DESC, owning_advertiser_cd DESC NULLS LAST
) USING (campaign_id)
LEFT JOIN agency_directory ON agency_cd = pcc
