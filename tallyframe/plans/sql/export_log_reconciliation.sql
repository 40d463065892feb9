-- Answer rows without a completion, and completions without answer rows.
WITH ev AS (SELECT DISTINCT ON (event_id) * FROM response_events ORDER BY event_id),
a AS (SELECT RESPONSEID AS response_id, count(*) AS answer_rows FROM survey_responses GROUP BY 1),
c AS (SELECT response_id, count(*) AS completed_events FROM ev WHERE event_type = 'completed' GROUP BY 1),
j AS (
    SELECT coalesce(a.response_id, c.response_id) AS response_id,
           coalesce(a.answer_rows, 0) AS answer_rows, coalesce(c.completed_events, 0) AS completed_events
    FROM a FULL OUTER JOIN c ON a.response_id = c.response_id
)
SELECT * FROM j WHERE (answer_rows > 0 AND completed_events = 0) OR (completed_events > 0 AND answer_rows = 0)
