SELECT *, min(lowest_fare) OVER search AS request_lowest_fare,
       lowest_fare::DOUBLE / (min(lowest_fare) OVER search)::DOUBLE AS fare_index,
       (rank() OVER (PARTITION BY request_id, shop_dt ORDER BY lowest_fare))::INTEGER AS fare_rank
FROM (
    SELECT request_id, shop_dttm::DATE AS shop_dt, carrier_cd, count(*) AS offers, min(fare) AS lowest_fare
    FROM shop_responses
    WHERE carrier_cd IS NOT NULL AND fare > 0
    GROUP BY ALL
)
WINDOW search AS (PARTITION BY request_id, shop_dt)
