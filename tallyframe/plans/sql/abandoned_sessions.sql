-- Started but never completed questionnaires, with how far the respondent got.
WITH ev AS (SELECT DISTINCT ON (event_id) * FROM response_events ORDER BY event_id),
per AS (
    SELECT response_id,
           bool_or(event_type = 'started') AS s, bool_or(event_type = 'completed') AS c,
           max(page) AS last_page, max(received_time) AS last_received_time, count(*) AS event_count,
           arg_min_null(channel, (received_time, event_id)) AS channel
    FROM ev GROUP BY 1
)
SELECT response_id, last_page, last_received_time, event_count, channel FROM per WHERE s AND NOT c
