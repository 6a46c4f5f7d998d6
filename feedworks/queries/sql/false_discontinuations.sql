-- uses: key_states, history_repair
SELECT source_cd, dimension, business_key, next_stamp AS detected_stamp, effective_ts, stamp_text AS discontinue_ts
FROM key_states JOIN history_repair h USING (source_cd, dimension, business_key)
WHERE is_false_absence AND stamp_text > h.effective_ts AND stamp_text < h.discontinue_ts
