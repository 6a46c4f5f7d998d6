-- uses: fact_of_all_rows
SELECT * EXCLUDE (same_day) FROM fact_of_all_rows WHERE NOT same_day
