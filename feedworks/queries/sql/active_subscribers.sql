-- uses: carrier_settings
SELECT DISTINCT shop_dt, kind, carrier_cd
FROM (SELECT DISTINCT shop_dttm::DATE AS shop_dt FROM shop_requests)
JOIN (SELECT *, unnest(['request', 'response']) AS kind FROM carrier_settings) ON shop_dt BETWEEN start_dt AND end_dt
WHERE carrier_cd IS NOT NULL AND if(kind = 'request', wants_requests, wants_responses)
