-- uses: event_load, history_repair
WITH open_rows AS (
    SELECT source_cd, dimension, business_key, string_split(attributes, '|^') AS f
    FROM history_repair
    WHERE discontinue_ts = '9999-12-31 00:00:00'
), owned AS (
    SELECT c.source_cd, nullif(a.f[2], '') AS category_cd, nullif(o.f[2], '') AS advertiser_cd,
           nullif(c.f[3], '') AS insertion_order_cd, campaign_id, pcc, impressions, clicks
    FROM event_load
    LEFT JOIN (
        SELECT * FROM open_rows WHERE dimension = 'campaign'
        QUALIFY row_number() OVER (PARTITION BY business_key ORDER BY source_cd) = 1
    ) c ON c.business_key = campaign_id::VARCHAR
    LEFT JOIN open_rows o
        ON o.dimension = 'insertion_order' AND o.source_cd = c.source_cd AND o.business_key = nullif(c.f[3], '')
    LEFT JOIN open_rows a
        ON a.dimension = 'advertiser' AND a.source_cd = c.source_cd AND a.business_key = nullif(o.f[2], '')
)
SELECT level, if(depth > 0, source_cd, NULL) AS source_cd, if(depth > 1, category_cd, NULL) AS category_cd,
       if(depth > 2, advertiser_cd, NULL) AS advertiser_cd, if(depth > 3, insertion_order_cd, NULL) AS insertion_order_cd,
       sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks, count(DISTINCT campaign_id) AS campaigns,
       count(DISTINCT pcc) AS agencies, sum(clicks)::DOUBLE / nullif(sum(impressions), 0) AS click_rate
FROM owned, (VALUES (0, 'total'), (1, 'source'), (2, 'category'), (3, 'advertiser'), (4, 'order')) levels(depth, level)
GROUP BY 1, 2, 3, 4, 5
