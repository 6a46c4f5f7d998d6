-- uses: key_states
WITH changes AS (
    SELECT *
    FROM (SELECT * REPLACE (if(is_false_absence, previous_attributes, attributes) AS attributes) FROM key_states)
    QUALIFY attributes IS DISTINCT FROM lag(attributes) OVER (PARTITION BY source_cd, dimension, business_key ORDER BY stamp)
)
SELECT source_cd, dimension, business_key, attributes, stamp_text AS effective_ts,
       lead(stamp_text, 1, '9999-12-31 00:00:00') OVER (PARTITION BY source_cd, dimension, business_key ORDER BY stamp)
           AS discontinue_ts
FROM changes
QUALIFY attributes IS NOT NULL
