-- Roles of the role mart whose five cells miss the role base (unknown trust texts).
WITH s AS (
    SELECT RESPONSEID AS id, NULLIF(NULLIF(trim(DEVTYPE, ' '), ''), 'NA') AS grp,
           NULLIF(NULLIF(trim(AIACC, ' '), ''), 'NA') AS trust
    FROM survey_responses
), pop AS (SELECT * FROM s WHERE grp IS NOT NULL AND trust IS NOT NULL),
levels(lvl) AS (VALUES ('Highly trust'), ('Somewhat trust'), ('Neither trust nor distrust'),
                       ('Somewhat distrust'), ('Highly distrust')),
bases AS (SELECT grp, count(DISTINCT id) AS base FROM pop GROUP BY grp),
cells AS (SELECT grp, trust, count(DISTINCT id) AS n FROM pop GROUP BY grp, trust),
mart AS (
    SELECT b.grp, coalesce(c.n, 0) AS n, b.base,
           ((coalesce(c.n, 0) * 20000 + b.base) // (2 * b.base))::DOUBLE / 10000 AS share
    FROM bases b CROSS JOIN levels l LEFT JOIN cells c ON c.grp = b.grp AND c.trust = l.lvl
), g AS (
    SELECT grp AS developer_role, count(*) AS trust_level_row_count, CAST(sum(n) AS BIGINT) AS summed_respondent_count,
           max(base) AS role_respondent_count, sum(share) AS summed_share
    FROM mart GROUP BY grp
)
SELECT * FROM g
WHERE trust_level_row_count <> 5 OR summed_respondent_count <> role_respondent_count OR abs(summed_share - 1) > 0.001
