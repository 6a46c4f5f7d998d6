-- Every event with its UTC time and date, and whether it has all its values.
SELECT *, epoch_ms(date_time * 1000) AS event_ts, epoch_ms(date_time * 1000)::DATE AS event_dt,
       list_count([is_imp, is_click, publisher_id, site_id, tag_id, insertion_order_id, line_item_id, creative_id]) = 8
           AS is_complete
FROM ad_events
