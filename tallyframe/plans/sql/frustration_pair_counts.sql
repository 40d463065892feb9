-- Respondents choosing both options of each frustration pair, per trust level.
WITH fcells AS (
    SELECT RESPONSEID AS response_id,
           string_split(NULLIF(NULLIF(trim(AIFRUSTRATION, ' '), ''), 'NA'), ';') AS parts
    FROM survey_responses
    WHERE NULLIF(NULLIF(trim(AIFRUSTRATION, ' '), ''), 'NA') IS NOT NULL
), ftoks AS (
    SELECT response_id, trim(parts[pos], ' ') AS tok FROM fcells, range(1, len(parts) + 1) r(pos)
), fl AS (
    SELECT DISTINCT response_id, CASE WHEN tok = 'Other (write in):' THEN 'Other' ELSE tok END AS opt
    FROM ftoks WHERE tok <> ''
), levels(lvl, ord) AS (
    VALUES ('Highly trust', 1), ('Somewhat trust', 2), ('Neither trust nor distrust', 3),
           ('Somewhat distrust', 4), ('Highly distrust', 5)
), trust AS (
    SELECT DISTINCT RESPONSEID AS response_id, l.lvl, l.ord
    FROM survey_responses JOIN levels l ON NULLIF(NULLIF(trim(AIACC, ' '), ''), 'NA') = l.lvl
),
pairs AS (SELECT a.response_id, a.opt AS option_a, b.opt AS option_b
          FROM fl a JOIN fl b ON a.response_id = b.response_id AND a.opt < b.opt),
c AS (SELECT t.lvl, option_a, option_b, count(DISTINCT p.response_id) AS n
      FROM pairs p JOIN trust t USING (response_id) GROUP BY ALL),
b AS (SELECT t.lvl, count(DISTINCT response_id) AS base FROM fl JOIN trust t USING (response_id) GROUP BY t.lvl)
SELECT lvl AS ai_trust_level, option_a, option_b, n AS respondent_count, base AS trust_group_respondent_count,
       ((n * 20000 + base) // (2 * base))::DOUBLE / 10000 AS share_of_trust_group
FROM c JOIN b USING (lvl)
