-- uses: snapshot_validation, snapshot_rows
WITH latest AS (
    SELECT source_cd, max(stamp) AS stamp, strptime(max(stamp)::VARCHAR, '%Y%m%d%H%M%S') AS taken
    FROM snapshot_validation
    WHERE verdict = 'accepted'
    GROUP BY source_cd
), delivered AS (
    SELECT source_cd, try_cast(business_key AS BIGINT) AS campaign_id,
           nullif(split_part(attributes, '|^', 2), '') AS campaign_name,
           nullif(split_part(attributes, '|^', 3), '') AS insertion_order_cd, taken
    FROM snapshot_rows JOIN latest USING (source_cd, stamp)
    WHERE dimension = 'campaign' AND regexp_full_match(business_key, '[1-9][0-9]{0,17}')
), merged AS (
    SELECT h.source_cd, h.campaign_id, h.campaign_name, h.insertion_order_cd, h.effective_ts,
           CASE WHEN h.discontinue_ts::DATE = DATE '9999-12-31' AND l.taken IS NOT NULL AND d.taken IS NULL
                THEN l.taken ELSE h.discontinue_ts END AS discontinue_ts
    FROM campaign_history h
    LEFT JOIN latest l ON l.source_cd = h.source_cd
    LEFT JOIN delivered d ON d.source_cd = h.source_cd AND d.campaign_id = h.campaign_id
        AND d.campaign_name IS NOT DISTINCT FROM h.campaign_name
        AND d.insertion_order_cd IS NOT DISTINCT FROM h.insertion_order_cd
    UNION ALL
    SELECT d.*, TIMESTAMP '9999-12-31'
    FROM delivered d
    ANTI JOIN campaign_history h ON d.source_cd = h.source_cd AND d.campaign_id = h.campaign_id
        AND d.campaign_name IS NOT DISTINCT FROM h.campaign_name
        AND d.insertion_order_cd IS NOT DISTINCT FROM h.insertion_order_cd AND h.discontinue_ts::DATE = DATE '9999-12-31'
)
SELECT DISTINCT * REPLACE (strftime(effective_ts, '%Y-%m-%d %H:%M:%S') AS effective_ts,
                           strftime(discontinue_ts, '%Y-%m-%d %H:%M:%S') AS discontinue_ts)
FROM merged
