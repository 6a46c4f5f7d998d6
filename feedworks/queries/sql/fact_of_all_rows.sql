-- The fact over all delivered rows, once with labels of any date and once with those of the same day.
-- uses: dated_events, pivot_labels, placement_actions
SELECT same_day, event_dt AS transaction_dt, line_item_id AS campaign_id, creative_id, publisher_name AS site_cd,
       upper(p.page_cd) AS page_cd, p.position AS position_cd, upper(l.host_cd) AS host_cd, action_cd,
       upper(l.pcc) AS pcc, segment_start_dt,
       kv_ecy_start_city_value, upper(kv_ecy_start_city_value) AS segment_start_city_cd,
       kv_aac_end_city_value, upper(kv_aac_end_city_value) AS segment_end_city_cd,
       sum(is_imp)::BIGINT AS impressions, sum(is_click)::BIGINT AS clicks
FROM (SELECT *, unnest([false, true]) AS same_day FROM dated_events WHERE is_complete) e
JOIN placement_actions p ON placement_id = tag_id
LEFT JOIN pivot_labels l ON l.auction_id_64 = e.auction_id_64 AND (NOT same_day OR label_dt = event_dt)
GROUP BY same_day, event_dt, line_item_id, creative_id, publisher_name, p.page_cd, p.position, action_cd, l.host_cd,
         l.pcc, segment_start_dt, kv_ecy_start_city_value, kv_aac_end_city_value
