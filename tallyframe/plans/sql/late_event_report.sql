-- Per UTC arrival day: delivered rows, distinct, late, clock-skewed and untimed events.
WITH r AS (
    SELECT CAST(timezone('UTC', received_time) AS DATE) AS received_day, * FROM response_events
)
SELECT received_day,
       count(*) AS delivered_rows,
       count(DISTINCT event_id) AS distinct_events,
       count(DISTINCT event_id) FILTER (WHERE received_time > event_time + INTERVAL 1 HOUR) AS late_events,
       count(DISTINCT event_id) FILTER (WHERE event_time > received_time) AS skewed_events,
       count(DISTINCT event_id) FILTER (WHERE event_time IS NULL) AS null_time_events
FROM r GROUP BY received_day
