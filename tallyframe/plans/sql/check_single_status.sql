-- (respondent, task) pairs given more than one AI adoption status.
WITH cells AS (
    SELECT RESPONSEID AS response_id, v.status, v.ord,
           string_split(NULLIF(NULLIF(trim(CASE v.ord
                              WHEN 1 THEN AITOOLCURRENTLYMOSTLYAI WHEN 2 THEN AITOOLCURRENTLYPARTIALLYAI
                              WHEN 3 THEN AITOOLPLANTOMOSTLYUSEAI WHEN 4 THEN AITOOLPLANTOPARTIALLYUSEAI
                              ELSE AITOOLDONTPLANTOUSEAIFORTHISTASK END, ' '), ''), 'NA'), ';') AS parts
    FROM survey_responses,
         (VALUES ('Currently mostly AI', 1), ('Currently partially AI', 2), ('Plan to mostly use AI', 3),
                 ('Plan to partially use AI', 4), ('Do not plan to use AI', 5)) v(status, ord)
), toks AS (
    SELECT response_id, status, ord, trim(parts[pos], ' ') AS tok FROM cells, range(1, len(parts) + 1) r(pos)
    WHERE parts IS NOT NULL
), tl AS (
    SELECT DISTINCT response_id, status, ord, CASE WHEN tok = 'Other (write in):' THEN 'Other' ELSE tok END AS task
    FROM toks WHERE tok <> ''
)
SELECT response_id, task AS ai_task, count(DISTINCT status) AS status_count
FROM tl GROUP BY 1, 2 HAVING count(DISTINCT status) > 1
