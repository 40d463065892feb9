-- Completions per UTC day of event time and channel, with events over 48 hours late set aside.
WITH ev AS (SELECT DISTINCT ON (event_id) * FROM response_events ORDER BY event_id),
c AS (
    SELECT event_id, channel, time_bucket(INTERVAL 1 DAY, timezone('UTC', event_time)) AS window_start,
           timezone('UTC', received_time) AS rt
    FROM ev WHERE event_type = 'completed' AND event_time IS NOT NULL
)
SELECT window_start, channel,
       count(*) FILTER (WHERE rt <= window_start + INTERVAL 1 DAY + INTERVAL 48 HOUR) AS completions,
       count(*) FILTER (WHERE rt > window_start + INTERVAL 1 DAY + INTERVAL 48 HOUR) AS late_dropped
FROM c GROUP BY window_start, channel
