-- uses: accepted_lines, creative_flatten
WITH shaped AS (
    SELECT source_cd, stamp, dimension, key_size,
           CASE dimension WHEN 'categories' THEN [f[1], f[2], replace(f[3], '.', ':'), replace(f[4], '.', ':')] ELSE f END AS f
    FROM accepted_lines
    JOIN (VALUES ('Advertiser.txt', 'advertiser', 1, 3), ('AllCategories.txt', 'categories', 1, 4),
                 ('Campaign.txt', 'campaign', 1, 4), ('CampaignTargeting.txt', 'campaign_targeting', 5, 5),
                 ('InsertionOrder.txt', 'insertion_order', 1, 4), ('Site.txt', 'site', 1, 3),
                 ('SearchtermTargetingVars.txt', 'searchterm_targeting_vars', 1, 2)
    ) shapes(member, dimension, key_size, field_count) USING (member)
    WHERE len(accepted_lines.f) = field_count
    UNION ALL
    SELECT source_cd, stamp, 'creative', 5,
           [coalesce(v, '') FOR v IN [creative_id, campaign_cd, site_cd, page_cd, position_cd, creative_name, click_url]]
    FROM creative_flatten
)
SELECT source_cd, stamp, dimension, array_to_string(f[:key_size], '|^') AS business_key,
       max(coalesce(array_to_string(f[key_size + 1:], '|^'), '')) AS attributes
FROM shaped
GROUP BY ALL
