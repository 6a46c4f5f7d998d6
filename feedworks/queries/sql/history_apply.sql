-- uses: key_states
SELECT source_cd, dimension, business_key, attributes, stamp_text AS effective_ts,
       lead(stamp_text, 1, '9999-12-31 00:00:00') OVER (PARTITION BY source_cd, dimension, business_key ORDER BY stamp)
           AS discontinue_ts
FROM key_states
WHERE attributes IS DISTINCT FROM previous_attributes
QUALIFY attributes IS NOT NULL
