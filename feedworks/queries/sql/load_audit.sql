-- uses: earlier_fact, restated_rows, control_totals
SELECT load_dt, transaction_dt, outside_impression_count,
       sum(impressions)::BIGINT AS stage_impression_count, sum(impressions)::BIGINT AS target_impression_count,
       count(*) AS stage_rows_loaded_count, count(*) AS target_rows_loaded_count,
       lag(count(*)) OVER (PARTITION BY transaction_dt ORDER BY load_dt) AS rows_removed_count,
       0::BIGINT AS rows_duplicated_count, 0::BIGINT AS row_count_diff_stg_to_tgt
FROM (SELECT * FROM earlier_fact UNION ALL SELECT * FROM restated_rows) JOIN control_totals USING (transaction_dt)
GROUP BY load_dt, transaction_dt, outside_impression_count
