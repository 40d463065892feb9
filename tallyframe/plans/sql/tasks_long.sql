-- Long AI-task rows: one per respondent, task and status.
WITH cells AS (
    SELECT RESPONSEID AS response_id, s.status, s.status_order,
           string_split(NULLIF(NULLIF(trim(s.cell, ' '), ''), 'NA'), ';') AS parts
    FROM survey_responses,
         (SELECT * FROM (VALUES
            ('Currently mostly AI', 1), ('Currently partially AI', 2), ('Plan to mostly use AI', 3),
            ('Plan to partially use AI', 4), ('Do not plan to use AI', 5)) v(status, status_order)) lv,
         LATERAL (SELECT lv.status, lv.status_order,
                         CASE lv.status_order
                              WHEN 1 THEN AITOOLCURRENTLYMOSTLYAI
                              WHEN 2 THEN AITOOLCURRENTLYPARTIALLYAI
                              WHEN 3 THEN AITOOLPLANTOMOSTLYUSEAI
                              WHEN 4 THEN AITOOLPLANTOPARTIALLYUSEAI
                              ELSE AITOOLDONTPLANTOUSEAIFORTHISTASK END AS cell) s
), tokens AS (
    SELECT response_id, status, status_order, trim(parts[pos], ' ') AS tok, pos
    FROM cells, range(1, len(parts) + 1) r(pos)
    WHERE parts IS NOT NULL
)
SELECT response_id,
       CASE WHEN tok = 'Other (write in):' THEN 'Other' ELSE tok END AS ai_task,
       status AS ai_task_status,
       CAST(status_order AS INTEGER) AS ai_task_status_order,
       CAST(min(pos) AS INTEGER) AS task_position
FROM tokens
WHERE tok <> ''
GROUP BY 1, 2, 3, 4
