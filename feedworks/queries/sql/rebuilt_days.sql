-- The fact rows that each of the two runs would build for each day, from that day's files alone.
-- uses: load_files, dated_events, placement_actions
WITH greatest_labels AS (
    SELECT load_dt, transaction_dt, auction_id_64, epoch_ms(date_time * 1000)::DATE AS label_dt,
           max(value) FILTER (key = 'hst') AS hst, max(value) FILTER (key = 'pcc') AS agency,
           max(value) FILTER (key = 'pdt') AS pdt, max(value) FILTER (key = 'ecy') AS ecy,
           max(value) FILTER (key = 'aac') AS aac
    FROM auction_labels JOIN load_files USING (file_path)
    WHERE feed = 'auction_kv_labels_feed' AND value IS NOT NULL
    GROUP BY ALL
), day_labels AS (
    SELECT *, CASE WHEN regexp_full_match(pdt, '[0-9]{8}') AND pdt >= '0001' THEN try_strptime(pdt, '%Y%m%d')::DATE END
        AS segment_start_dt
    FROM greatest_labels
)
SELECT transaction_dt, line_item_id AS campaign_id, creative_id, publisher_name AS site_cd, upper(p.page_cd) AS page_cd,
       p.position AS position_cd, upper(hst) AS host_cd, action_cd, upper(agency) AS pcc, segment_start_dt,
       ecy AS kv_ecy_start_city_value, upper(ecy) AS segment_start_city_cd,
       aac AS kv_aac_end_city_value, upper(aac) AS segment_end_city_cd,
       sum(is_imp)::BIGINT AS impressions, sum(is_click)::BIGINT AS clicks, load_dt, is_due
FROM dated_events
JOIN load_files USING (file_path)
JOIN placement_actions p ON placement_id = tag_id
LEFT JOIN day_labels USING (load_dt, transaction_dt, auction_id_64)
WHERE feed = 'standard_feed' AND is_complete AND event_dt = transaction_dt
GROUP BY load_dt, is_due, transaction_dt, line_item_id, creative_id, publisher_name, p.page_cd, p.position, action_cd,
         hst, agency, segment_start_dt, ecy, aac
