-- uses: event_load
SELECT activity_dt, origin, destination, coalesce(s.n, 0) AS requests, coalesce(a.shown, 0)::BIGINT AS impressions,
       coalesce(a.clicked, 0)::BIGINT AS clicks, coalesce(a.shown, 0)::DOUBLE / s.n AS impressions_per_request
FROM (
    SELECT transaction_dt AS activity_dt, segment_start_city_cd AS origin, segment_end_city_cd AS destination,
           sum(impressions) AS shown, sum(clicks) AS clicked
    FROM event_load
    GROUP BY ALL
) a FULL JOIN (
    SELECT shop_dttm::DATE AS activity_dt, upper(origin) AS origin, upper(destination) AS destination,
           count(DISTINCT request_id) AS n
    FROM shop_requests
    WHERE is_robotic IS NOT TRUE
    GROUP BY ALL
) s USING (activity_dt, origin, destination)
WHERE origin IS NOT NULL AND destination IS NOT NULL
