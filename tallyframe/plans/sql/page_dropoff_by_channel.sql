WITH distinct_events AS (SELECT DISTINCT * FROM response_events),
abandoned AS (
  SELECT response_id, max(page) AS last_page, arg_min_null(channel, (received_time, event_id)) AS channel
  FROM distinct_events GROUP BY response_id
  HAVING bool_or(event_type = 'started') AND NOT bool_or(event_type = 'completed')
),
grouped AS (SELECT last_page, channel, count(*) AS n FROM abandoned GROUP BY ALL)
SELECT g.last_page, g.channel, p.page_title,
       coalesce(g.last_page >= (SELECT max(page_number) FROM questionnaire_pages), false) AS on_final_page,
       g.n AS respondent_count,
       floor(g.n * 10000.0 / sum(g.n) OVER (PARTITION BY g.channel) + 0.5) / 10000.0 AS share_of_channel
FROM grouped g LEFT JOIN questionnaire_pages p ON p.page_number = g.last_page
