-- uses: included_requests, fare_index, branded_fares
SELECT request_id, carrier_cd, shop_dt, shop_dttm, agency_cd, origin, destination, is_robotic, offers, lowest_fare,
       f.fare_index, category_sets
FROM fare_index f
JOIN branded_fares USING (request_id, shop_dt, carrier_cd)
JOIN included_requests USING (request_id, shop_dt)
