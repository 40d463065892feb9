-- Observed AI sentiment cells per developer role.
WITH pop AS (
    SELECT DISTINCT RESPONSEID AS id,
           NULLIF(NULLIF(trim(DEVTYPE, ' '), ''), 'NA') AS role,
           NULLIF(NULLIF(trim(AISENT, ' '), ''), 'NA') AS sentiment
    FROM survey_responses
), p AS (SELECT * FROM pop WHERE role IS NOT NULL AND sentiment IS NOT NULL),
bases AS (SELECT role, count(DISTINCT id) AS base FROM p GROUP BY role),
cells AS (SELECT role, sentiment, count(DISTINCT id) AS n FROM p GROUP BY role, sentiment)
SELECT c.role AS developer_role, c.sentiment AS ai_sentiment, c.n AS respondent_count,
       b.base AS role_respondent_count,
       ((c.n * 20000 + b.base) // (2 * b.base))::DOUBLE / 10000 AS respondent_share_within_role
FROM cells c JOIN bases b USING (role)
