-- uses: shopping_ready_days, active_subscribers, shopping_request_feed, shopping_response_feed
SELECT shop_dt, kind, carrier_cd, 'shop_' || kind || '_PROD_v1_' || shop_dt || '_' || carrier_cd || '.csv' AS file_name,
       count(amount) AS row_count, coalesce(sum(amount), 0)::BIGINT AS measure_total
FROM active_subscribers
JOIN shopping_ready_days USING (shop_dt)
LEFT JOIN (
    SELECT shop_dt, 'request' AS kind, carrier_cd, requests AS amount FROM shopping_request_feed
    UNION ALL SELECT shop_dt, 'response', carrier_cd, offers FROM shopping_response_feed
) USING (shop_dt, kind, carrier_cd)
WHERE is_ready
GROUP BY ALL
