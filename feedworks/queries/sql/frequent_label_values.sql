SELECT key AS label_key, upper(value) AS label_value, count(*) AS estimated_rows,
       (sum(count(*)) OVER (PARTITION BY key))::BIGINT AS key_rows
FROM auction_labels
WHERE value IS NOT NULL
GROUP BY key, upper(value)
QUALIFY estimated_rows * 100 >= key_rows
