WITH searches AS (SELECT DISTINCT request_id, shop_dttm::DATE AS request_dt FROM shop_requests)
SELECT shop_dt, count(*) FILTER (what IN ('answered', 'unanswered')) AS requests,
       count(*) FILTER (what = 'unanswered') AS unanswered_requests,
       count(*) FILTER (what IN ('matched', 'other_day', 'orphan')) AS offers,
       count(*) FILTER (what = 'matched') AS matched_offers, count(*) FILTER (what = 'other_day') AS other_day_offers,
       count(*) FILTER (what = 'orphan') AS orphan_offers
FROM (
    SELECT request_dt AS shop_dt, if(request_id IN (SELECT request_id FROM shop_responses), 'answered', 'unanswered') AS what
    FROM searches
    UNION ALL
    SELECT shop_dttm::DATE,
           CASE WHEN request_dt IS NULL THEN 'orphan' WHEN request_dt = shop_dttm::DATE THEN 'matched' ELSE 'other_day' END
    FROM shop_responses LEFT JOIN searches USING (request_id)
)
GROUP BY ALL
