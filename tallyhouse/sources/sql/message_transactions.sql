-- Each valid message once, as a raw transaction whose timestamp is the event time.
-- uses: valid_deliveries
SELECT DISTINCT * EXCLUDE (event_time) REPLACE (event_time AS "timestamp") FROM valid_deliveries
