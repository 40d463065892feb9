-- One row per respondent who completed: completions, first and last arrival, first event time.
WITH ev AS (SELECT DISTINCT ON (event_id) * FROM response_events ORDER BY event_id)
SELECT response_id, count(*) AS completion_count,
       min(received_time) AS first_completed_received, max(received_time) AS last_completed_received,
       min(event_time) AS first_completed_event_time
FROM ev WHERE event_type = 'completed' GROUP BY response_id
