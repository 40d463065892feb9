-- One row per distinct event, all columns unchanged.
WITH ev AS (SELECT DISTINCT ON (event_id) * FROM response_events ORDER BY event_id)
SELECT event_id, response_id, event_type, event_time, received_time, page, channel, client_info FROM ev
