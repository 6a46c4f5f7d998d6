-- A period starts with its version or with the end of a parent, at a time when no parent holds.
-- uses: history_repair
WITH split AS (
    SELECT *, string_split(business_key || '|^' || attributes, '|^') AS f FROM history_repair
), children AS (
    SELECT split.* EXCLUDE (f), parent_dimension, f[place] AS parent_cd
    FROM split
    JOIN (VALUES ('campaign', 4, 'insertion_order'), ('insertion_order', 3, 'advertiser'), ('advertiser', 3, 'categories'),
                 ('creative', 2, 'campaign'), ('creative', 3, 'site'), ('campaign_targeting', 1, 'campaign'),
                 ('campaign_targeting', 3, 'searchterm_targeting_vars')
    ) links(dimension, place, parent_dimension) USING (dimension)
    WHERE f[place] <> ''
), parents AS (
    SELECT source_cd, dimension AS parent_dimension, f[if(dimension = 'campaign', 2, 1)] AS parent_cd,
           list({'since': effective_ts, 'till': discontinue_ts}) AS held
    FROM split
    GROUP BY ALL
), starts AS (
    SELECT *, unnest(list_distinct([effective_ts] || coalesce([p.till FOR p IN held], []))) AS orphan_from
    FROM children LEFT JOIN parents USING (source_cd, parent_dimension, parent_cd)
)
SELECT source_cd, dimension, business_key, effective_ts, parent_dimension, parent_cd, orphan_from,
       least(discontinue_ts, list_min([p.since FOR p IN held IF p.since > orphan_from])) AS orphan_to
FROM starts
WHERE orphan_from >= effective_ts AND orphan_from < discontinue_ts
    AND coalesce(len([1 FOR p IN held IF p.since <= orphan_from AND orphan_from < p.till]), 0) = 0
