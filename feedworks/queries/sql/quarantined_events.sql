-- uses: dated_events, load_files
SELECT file_path, auction_id_64, date_time, is_imp, publisher_id, site_id, tag_id, insertion_order_id, line_item_id,
       creative_id, is_click, transaction_dt AS delivery_dt,
       CASE WHEN NOT is_complete THEN 'incomplete' WHEN event_dt <> transaction_dt THEN 'held_back'
            ELSE 'unknown_tag' END AS fault,
       CASE WHEN is_imp IS NULL THEN 'is_imp' WHEN publisher_id IS NULL THEN 'publisher_id'
            WHEN site_id IS NULL THEN 'site_id' WHEN tag_id IS NULL THEN 'tag_id'
            WHEN insertion_order_id IS NULL THEN 'insertion_order_id' WHEN line_item_id IS NULL THEN 'line_item_id'
            WHEN creative_id IS NULL THEN 'creative_id' WHEN is_click IS NULL THEN 'is_click' END AS missing_column
FROM dated_events JOIN load_files USING (file_path)
WHERE load_dt = DATE '2024-03-14' AND is_due AND feed = 'standard_feed'
  AND NOT (is_complete AND event_dt = transaction_dt AND EXISTS (SELECT 1 FROM placements WHERE placement_id = tag_id))
