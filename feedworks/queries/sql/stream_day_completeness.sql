-- uses: day_completeness
SELECT transaction_dt, feed_hours, status FROM day_completeness
