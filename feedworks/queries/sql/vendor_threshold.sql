-- uses: last_action_wins
SELECT customer_id, agency_cd, count(*) AS vendor_count, count(*) - 200 AS excess, max(file_id) AS last_file_id
FROM last_action_wins
GROUP BY ALL
HAVING count(*) > 200
