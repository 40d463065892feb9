-- The frustration mart as CSV text fields: TRUE/FALSE, four-decimal shares, empty null rank.
WITH cells AS (
    SELECT RESPONSEID AS response_id,
           string_split(NULLIF(NULLIF(trim(AIFRUSTRATION, ' '), ''), 'NA'), ';') AS parts
    FROM survey_responses
    WHERE NULLIF(NULLIF(trim(AIFRUSTRATION, ' '), ''), 'NA') IS NOT NULL
), tokens AS (
    SELECT response_id, trim(parts[pos], ' ') AS tok FROM cells, range(1, len(parts) + 1) r(pos)
), long AS (
    SELECT DISTINCT response_id, CASE WHEN tok = 'Other (write in):' THEN 'Other' ELSE tok END AS opt
    FROM tokens WHERE tok <> ''
), levels(lvl, ord) AS (
    VALUES ('Highly trust', 1), ('Somewhat trust', 2), ('Neither trust nor distrust', 3),
           ('Somewhat distrust', 4), ('Highly distrust', 5)
), trust AS (
    SELECT DISTINCT RESPONSEID AS response_id, l.lvl, l.ord
    FROM survey_responses JOIN levels l ON NULLIF(NULLIF(trim(AIACC, ' '), ''), 'NA') = l.lvl
), j AS (SELECT t.lvl, t.ord, l.opt, l.response_id FROM long l JOIN trust t USING (response_id)),
bases AS (SELECT lvl, count(DISTINCT response_id) AS base FROM j GROUP BY lvl),
c AS (SELECT lvl, ord, opt, count(DISTINCT response_id) AS n FROM j GROUP BY lvl, ord, opt),
m AS (
    SELECT c.lvl, c.ord, c.opt, c.n, b.base,
           opt NOT IN ('I don’t use AI tools regularly', 'I haven’t encountered any problems') AS flag
    FROM c JOIN bases b USING (lvl)
)
SELECT lvl AS AI_TRUST_LEVEL, CAST(ord AS VARCHAR) AS AI_TRUST_ORDER, opt AS AI_FRUSTRATION,
       CASE WHEN flag THEN 'TRUE' ELSE 'FALSE' END AS IS_ACTUAL_FRUSTRATION,
       CAST(n AS VARCHAR) AS RESPONDENT_COUNT, CAST(base AS VARCHAR) AS TRUST_GROUP_RESPONDENT_COUNT,
       CAST(CAST((n * 20000 + base) // (2 * base) AS DECIMAL(18, 0)) / 10000 AS DECIMAL(5, 4))::VARCHAR
           AS RESPONDENT_SHARE_WITHIN_TRUST,
       CASE WHEN flag THEN CAST(dense_rank() OVER (PARTITION BY lvl, flag ORDER BY n DESC) AS VARCHAR) END
           AS FRUSTRATION_RANK_WITHIN_TRUST
FROM m
