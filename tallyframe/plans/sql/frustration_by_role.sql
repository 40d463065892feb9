-- AI-frustration prevalence and dense rank per developer role.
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
roles AS (
    SELECT DISTINCT RESPONSEID AS response_id, NULLIF(NULLIF(trim(DEVTYPE, ' '), ''), 'NA') AS role
    FROM survey_responses WHERE NULLIF(NULLIF(trim(DEVTYPE, ' '), ''), 'NA') IS NOT NULL
), j AS (SELECT role, opt, response_id FROM fl JOIN roles USING (response_id)),
b AS (SELECT role, count(DISTINCT response_id) AS base FROM j GROUP BY role),
c AS (SELECT role, opt, count(DISTINCT response_id) AS n FROM j GROUP BY role, opt),
m AS (SELECT c.*, b.base, opt NOT IN ('I don’t use AI tools regularly', 'I haven’t encountered any problems') AS flag
      FROM c JOIN b USING (role))
SELECT role AS developer_role, opt AS ai_frustration, flag AS is_actual_frustration, n AS respondent_count,
       base AS role_group_respondent_count,
       CAST((n * 20000 + base) // (2 * base) AS DECIMAL(18, 0)) / 10000 AS respondent_share_within_role,
       CASE WHEN flag THEN CAST(dense_rank() OVER (PARTITION BY role, flag ORDER BY n DESC) AS INTEGER) END
           AS frustration_rank_within_role
FROM m
