-- uses: last_action_wins, vendor_threshold
SELECT customer_id, agency_cd, vendor_type_cd, string_agg(vendor_cd, ',' ORDER BY vendor_cd) AS vendor_list,
       count(*) AS vendor_count
FROM last_action_wins ANTI JOIN vendor_threshold USING (customer_id)
GROUP BY ALL
