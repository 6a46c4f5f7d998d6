-- uses: fare_index
SELECT request_id, carrier_cd, shop_dt, origin, destination, offers, lowest_fare
FROM fare_index
JOIN (SELECT DISTINCT request_id, shop_dttm::DATE AS shop_dt, origin, destination FROM shop_requests)
    USING (request_id, shop_dt)
