-- uses: earlier_fact, event_restatement, snapshot_rows, snapshot_validation, agency_directory, control_totals
WITH facts AS (
    SELECT DATE '2024-03-16' AS run_dt, transaction_dt, pcc, campaign_id, impressions, clicks FROM earlier_fact
    UNION ALL
    SELECT DATE '2024-03-27', transaction_dt, pcc, campaign_id, impressions, clicks
    FROM event_restatement WHERE store = 'fact'
), latest AS (
    SELECT run_dt, source_cd, max(stamp) AS stamp
    FROM snapshot_validation
    JOIN (VALUES (DATE '2024-03-16', 20240316000000), (DATE '2024-03-27', 99999999999999)) runs(run_dt, cutoff)
        ON stamp < cutoff
    WHERE verdict = 'accepted'
    GROUP BY ALL
), open_rows AS (
    SELECT run_dt, source_cd, dimension, business_key, [nullif(v, '') FOR v IN string_split(attributes, '|^')] AS f
    FROM snapshot_rows JOIN latest USING (source_cd, stamp)
), campaigns AS (
    SELECT c.run_dt, TRY_CAST(c.business_key AS BIGINT) AS campaign_id, c.f[2] AS campaign_name,
           coalesce(o.f[1], '') AS insertion_order_name, o.f[2] AS owning_advertiser_cd
    FROM open_rows c JOIN open_rows o ON o.run_dt = c.run_dt AND o.source_cd = c.source_cd AND o.business_key = c.f[3]
    WHERE c.dimension = 'campaign' AND regexp_full_match(c.business_key, '[1-9][0-9]{0,17}')
        AND o.dimension = 'insertion_order' AND o.f[3] = 'Velmora Media'
    QUALIFY row_number() OVER (PARTITION BY c.run_dt, campaign_id
        ORDER BY campaign_name DESC NULLS LAST, insertion_order_name DESC, owning_advertiser_cd DESC NULLS LAST) = 1
), shares AS (
    SELECT run_dt, transaction_dt, pcc, campaign_id, campaign_name, insertion_order_name, owning_advertiser_cd,
           sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks
    FROM facts JOIN campaigns USING (run_dt, campaign_id)
    GROUP BY ALL
)
SELECT shares.* EXCLUDE (impressions, clicks), agency_name, country_cd, impressions, clicks,
       strftime(transaction_dt + 2, 'PCC_IMPRESSIONS_%Y%m%d-0300') AS file_name,
       (outside_impression_count - loaded)::BIGINT AS impression_difference
FROM shares
JOIN (SELECT run_dt, transaction_dt, sum(impressions) AS loaded FROM facts GROUP BY ALL) USING (run_dt, transaction_dt)
JOIN control_totals USING (transaction_dt)
LEFT JOIN agency_directory ON agency_cd = pcc
QUALIFY run_dt = min(run_dt) OVER (PARTITION BY transaction_dt)
