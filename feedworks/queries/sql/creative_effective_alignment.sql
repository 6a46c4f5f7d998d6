-- uses: dimension_history_load
WITH open_rows AS (FROM dimension_history_load WHERE starts_with(discontinue_ts, '9999-12-31'))
SELECT c.source_cd, c.business_key, c.effective_ts AS original_effective_ts, max(p.effective_ts) AS campaign_effective_ts,
       greatest(c.effective_ts, max(p.effective_ts)) AS effective_ts,
       coalesce(max(p.effective_ts) > c.effective_ts, false) AS moved
FROM open_rows c
LEFT JOIN open_rows p ON p.dimension = 'campaign' AND p.source_cd = c.source_cd
    AND nullif(split_part(p.attributes, '|^', 1), '') = split_part(c.business_key, '|^', 2)
WHERE c.dimension = 'creative'
GROUP BY c.source_cd, c.business_key, c.effective_ts
