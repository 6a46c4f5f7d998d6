SELECT auction_id_64, label_dt, host_cd, pcc,
       CASE WHEN regexp_full_match(pdt, '[0-9]{8}') AND pdt >= '0001' THEN try_strptime(pdt, '%Y%m%d')::DATE END
           AS segment_start_dt,
       ecy AS kv_ecy_start_city_value, aac AS kv_aac_end_city_value
FROM (
    SELECT auction_id_64, epoch_ms(date_time * 1000)::DATE AS label_dt,
           max(value) FILTER (key = 'hst') AS host_cd, max(value) FILTER (key = 'pcc') AS pcc,
           max(value) FILTER (key = 'pdt') AS pdt, max(value) FILTER (key = 'ecy') AS ecy,
           max(value) FILTER (key = 'aac') AS aac
    FROM auction_labels
    WHERE value IS NOT NULL
    GROUP BY ALL
)
