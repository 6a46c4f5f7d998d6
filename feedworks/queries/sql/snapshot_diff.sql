-- uses: key_states
SELECT source_cd, stamp, dimension, business_key,
       CASE WHEN previous_attributes IS NULL THEN 'new' WHEN attributes IS NULL THEN 'delete' ELSE 'update' END AS change,
       previous_attributes AS old_attributes, attributes AS new_attributes
FROM key_states
WHERE attributes IS DISTINCT FROM previous_attributes
