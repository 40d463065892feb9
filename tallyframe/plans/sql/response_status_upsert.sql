-- Current status per respondent session.
WITH ev AS (SELECT DISTINCT ON (event_id) * FROM response_events ORDER BY event_id)
SELECT response_id, count(*) AS events_seen,
       arg_max_null(event_type, (received_time, event_id)) AS last_event_type,
       arg_max_null(page, (received_time, event_id)) AS last_page,
       arg_max_null(channel, (received_time, event_id)) AS last_channel,
       max(received_time) AS last_received_time,
       min(received_time) AS first_received_time,
       bool_or(event_type = 'completed') AS completed
FROM ev GROUP BY response_id
