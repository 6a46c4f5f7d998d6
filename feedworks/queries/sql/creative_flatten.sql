-- uses: accepted_lines
WITH fields AS (SELECT * REPLACE ([nullif(field, '') FOR field IN f] AS f) FROM accepted_lines)
SELECT DISTINCT c.source_cd, c.stamp, c.f[1] AS creative_id, c.f[2] AS campaign_cd, s.f[2] AS site_cd, s.f[3] AS page_cd,
       p.f[2] AS position_cd, c.f[3] AS creative_name, c.f[4] AS click_url
FROM (FROM fields WHERE member = 'Creative.txt' AND len(f) = 4) c
LEFT JOIN (FROM fields WHERE member = 'CampaignSite.txt' AND len(f) = 3) s
    ON s.source_cd = c.source_cd AND s.stamp = c.stamp AND s.f[1] = c.f[2]
LEFT JOIN (FROM fields WHERE member = 'CreativePosition.txt' AND len(f) = 2) p
    ON p.source_cd = c.source_cd AND p.stamp = c.stamp AND p.f[1] = c.f[1]
