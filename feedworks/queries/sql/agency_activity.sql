-- uses: event_load, agency_directory, last_action_wins
SELECT agency_cd, agency_name, country_cd,
       (SELECT coalesce(sum(impressions), 0) FROM event_load WHERE pcc = a.agency_cd)::BIGINT AS impressions,
       (SELECT coalesce(sum(clicks), 0) FROM event_load WHERE pcc = a.agency_cd)::BIGINT AS clicks,
       (SELECT count(DISTINCT request_id) FROM shop_requests r WHERE r.agency_cd = a.agency_cd) AS requests,
       (SELECT count(DISTINCT request_id) FROM shop_requests r WHERE r.agency_cd = a.agency_cd AND is_robotic)
           AS robotic_requests,
       (SELECT count(DISTINCT (vendor_type_cd, vendor_cd)) FROM last_action_wins w WHERE w.agency_cd = a.agency_cd)
           AS vendor_count
FROM (
    SELECT pcc AS agency_cd FROM event_load
    UNION SELECT agency_cd FROM shop_requests
    UNION SELECT agency_cd FROM agency_directory
) a
LEFT JOIN agency_directory USING (agency_cd)
WHERE agency_cd IS NOT NULL
