-- uses: sidecar_row_counts
WITH counted AS (
    SELECT bundle, split_part(bundle, '_', 1) AS source_cd, try_cast(split_part(bundle, '_', 3) AS BIGINT) AS stamp,
           (10 - count(*) FILTER (member IN (
               'Advertiser.txt', 'AllCategories.txt', 'Campaign.txt', 'CampaignSite.txt', 'CampaignTargeting.txt',
               'Creative.txt', 'CreativePosition.txt', 'InsertionOrder.txt', 'SearchtermTargetingVars.txt', 'Site.txt'
           )))::INTEGER AS missing_members,
           (count(*) FILTER (status <> 'ok'))::INTEGER AS sidecar_faults
    FROM staged_files LEFT JOIN sidecar_row_counts USING (bundle, member)
    WHERE kind = 'snapshot' AND regexp_full_match(bundle, '[^_]+_[^_]+_[0-9]{14}_REFERENCE\.tar\.gz')
      AND year(try_strptime(split_part(bundle, '_', 3), '%Y%m%d%H%M%S')) >= 1
    GROUP BY ALL
), alone AS (
    SELECT *, CASE WHEN row_number() OVER (PARTITION BY source_cd, stamp // 1000000 ORDER BY stamp DESC, bundle) > 1
                   THEN 'superseded' WHEN missing_members + sidecar_faults > 0 THEN 'rejected' END AS verdict
    FROM counted
)
SELECT * REPLACE (coalesce(verdict, CASE WHEN EXISTS (
    SELECT 1 FROM alone o WHERE o.source_cd = a.source_cd AND o.stamp < a.stamp AND o.verdict = 'rejected'
) THEN 'waiting' ELSE 'accepted' END) AS verdict)
FROM alone a
