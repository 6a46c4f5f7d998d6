SELECT shop_dttm::DATE AS shop_dt, count(*) FILTER (is_request) AS request_rows,
       count(*) FILTER (NOT is_request) AS response_rows,
       (count(DISTINCT hour(shop_dttm)) FILTER (NOT is_request))::INTEGER AS response_hours,
       bool_or(is_request) AND bool_or(NOT is_request AND hour(shop_dttm) = 23) AS is_ready
FROM (SELECT shop_dttm, true AS is_request FROM shop_requests UNION ALL SELECT shop_dttm, false FROM shop_responses)
GROUP BY ALL
