-- uses: valid_deliveries
SELECT DISTINCT * EXCLUDE (event_time) FROM valid_deliveries
