-- uses: listed_events
WITH clicks AS (
    SELECT c.*, (
        SELECT max(i.date_time) FROM listed_events i
        WHERE i.is_imp = 1 AND i.auction_id_64 = c.auction_id_64 AND i.line_item_id = c.line_item_id
            AND i.date_time <= c.date_time
    ) AS shown
    FROM listed_events c
    WHERE c.is_click = 1
), ranked AS (
    SELECT *, shown IS NOT NULL
        AND row_number() OVER (PARTITION BY auction_id_64, line_item_id, shown ORDER BY date_time) = 1 AS is_first
    FROM clicks
)
SELECT event_dt AS click_dt, line_item_id AS campaign_id, count(*) AS clicks, count(*) FILTER (is_first) AS first_clicks,
       count(shown) FILTER (NOT is_first) AS repeat_clicks, count(*) - count(shown) AS orphan_clicks,
       count(*) FILTER (is_first AND epoch_ms(shown * 1000)::DATE < event_dt) AS later_day_clicks,
       avg(date_time - shown) FILTER (is_first) AS mean_delay_seconds
FROM ranked
GROUP BY event_dt, line_item_id
