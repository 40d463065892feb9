-- Per task: respondents using AI for it now, planning to, or not planning to.
WITH cells AS (
    SELECT RESPONSEID AS response_id, v.ord,
           string_split(NULLIF(NULLIF(trim(CASE v.ord
                              WHEN 1 THEN AITOOLCURRENTLYMOSTLYAI WHEN 2 THEN AITOOLCURRENTLYPARTIALLYAI
                              WHEN 3 THEN AITOOLPLANTOMOSTLYUSEAI WHEN 4 THEN AITOOLPLANTOPARTIALLYUSEAI
                              ELSE AITOOLDONTPLANTOUSEAIFORTHISTASK END, ' '), ''), 'NA'), ';') AS parts
    FROM survey_responses, (VALUES (1), (2), (3), (4), (5)) v(ord)
), toks AS (
    SELECT response_id, ord, trim(parts[pos], ' ') AS tok FROM cells, range(1, len(parts) + 1) r(pos)
    WHERE parts IS NOT NULL
), tl AS (
    SELECT DISTINCT response_id, ord, CASE WHEN tok = 'Other (write in):' THEN 'Other' ELSE tok END AS task
    FROM toks WHERE tok <> ''
), c AS (
    SELECT task, count(DISTINCT response_id) AS respondents,
           count(DISTINCT CASE WHEN ord IN (1, 2) THEN response_id END) AS currently_using,
           count(DISTINCT CASE WHEN ord IN (3, 4) THEN response_id END) AS planning,
           count(DISTINCT CASE WHEN ord = 5 THEN response_id END) AS not_planning
    FROM tl GROUP BY task
)
SELECT task AS ai_task, respondents, currently_using, planning, not_planning,
       ((currently_using * 20000 + respondents) // (2 * respondents))::DOUBLE / 10000 AS current_share
FROM c
