-- uses: event_load
SELECT * EXCLUDE (load_dt) FROM event_load
