-- First start, first completion after it, whole-second duration and page saves per respondent.
WITH ev AS (SELECT DISTINCT ON (event_id) * FROM response_events ORDER BY event_id),
t AS (SELECT * FROM ev WHERE event_time IS NOT NULL),
s AS (SELECT response_id, min(event_time) AS first_started FROM t WHERE event_type = 'started' GROUP BY 1),
c AS (
    SELECT s.response_id, s.first_started,
           min(t.event_time) FILTER (WHERE t.event_type = 'completed' AND t.event_time >= s.first_started) AS first_completed
    FROM s LEFT JOIN t USING (response_id) GROUP BY 1, 2
)
SELECT c.response_id, c.first_started, c.first_completed,
       CASE WHEN c.first_completed IS NOT NULL
            THEN CAST(floor((epoch_us(c.first_completed) - epoch_us(c.first_started)) / 1000000) AS BIGINT) END
           AS duration_seconds,
       (SELECT count(DISTINCT t.event_id) FROM t
        WHERE t.response_id = c.response_id AND t.event_type = 'page_saved' AND t.event_time >= c.first_started
          AND (c.first_completed IS NULL OR t.event_time <= c.first_completed)) AS page_saves
FROM c
