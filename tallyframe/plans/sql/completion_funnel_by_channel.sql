-- Started, completed and abandoned questionnaires per first channel, with the completion rate.
WITH ev AS (SELECT DISTINCT ON (event_id) * FROM response_events ORDER BY event_id),
per AS (
    SELECT response_id, bool_or(event_type = 'started') AS s, bool_or(event_type = 'completed') AS c,
           arg_min_null(channel, (received_time, event_id)) AS channel
    FROM ev GROUP BY 1
), g AS (
    SELECT channel, count(*) FILTER (WHERE s) AS started, count(*) FILTER (WHERE c) AS completed,
           count(*) FILTER (WHERE s AND NOT c) AS abandoned
    FROM per GROUP BY channel
)
SELECT channel, started, completed, abandoned,
       CASE WHEN started > 0 THEN ((completed * 20000 + started) // (2 * started))::DOUBLE / 10000 END AS completion_rate
FROM g
