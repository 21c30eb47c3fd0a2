-- uses: valid_deliveries
SELECT * EXCLUDE (message_id, publish_time, event_time) FROM valid_deliveries
