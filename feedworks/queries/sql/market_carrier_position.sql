-- uses: shopping_response_feed
SELECT shop_dt, origin, destination, carrier_cd, count(*) AS requests_offered,
       count(*) FILTER (lowest_fare = cheapest) AS requests_cheapest, count(*) / min(searches) AS presence_share,
       avg(fare_index) AS mean_fare_index, min(lowest_fare) AS lowest_fare
FROM (
    SELECT *, min(lowest_fare) OVER (PARTITION BY request_id) AS cheapest,
           count(DISTINCT request_id) OVER (PARTITION BY shop_dt, origin, destination) AS searches
    FROM shopping_response_feed
    WHERE origin IS NOT NULL AND destination IS NOT NULL AND is_robotic IS NOT TRUE
)
GROUP BY shop_dt, origin, destination, carrier_cd
