-- (trust level, task) groups whose status counts or shares do not add up (two statuses for one task).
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
),
levels(lvl, tord) AS (
    VALUES ('Highly trust', 1), ('Somewhat trust', 2), ('Neither trust nor distrust', 3),
           ('Somewhat distrust', 4), ('Highly distrust', 5)
), trust AS (
    SELECT DISTINCT RESPONSEID AS response_id, l.lvl
    FROM survey_responses JOIN levels l ON NULLIF(NULLIF(trim(AIACC, ' '), ''), 'NA') = l.lvl
), j AS (SELECT * FROM tl JOIN trust USING (response_id)),
tb AS (SELECT lvl, task, count(DISTINCT response_id) AS tbase FROM j GROUP BY ALL),
c AS (SELECT lvl, task, status, count(DISTINCT response_id) AS n FROM j GROUP BY ALL),
m AS (SELECT c.*, tb.tbase, ((c.n * 20000 + tb.tbase) // (2 * tb.tbase))::DOUBLE / 10000 AS share
      FROM c JOIN tb USING (lvl, task)),
g AS (
    SELECT lvl AS ai_trust_level, task AS ai_task, CAST(sum(n) AS BIGINT) AS summed_status_respondent_count,
           min(tbase) AS minimum_task_denominator, max(tbase) AS maximum_task_denominator,
           sum(share) AS summed_status_share
    FROM m GROUP BY ALL
)
SELECT * FROM g
WHERE minimum_task_denominator <> maximum_task_denominator
   OR summed_status_respondent_count <> maximum_task_denominator
   OR abs(summed_status_share - 1) > 0.0005
