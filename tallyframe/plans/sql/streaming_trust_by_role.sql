-- The role mart over answer rows whose id has a completed event.
WITH done AS (SELECT DISTINCT response_id FROM response_events WHERE event_type = 'completed'),
s AS (
    SELECT RESPONSEID AS id,
           NULLIF(NULLIF(trim(DEVTYPE, ' '), ''), 'NA') AS grp,
           NULLIF(NULLIF(trim(AIACC, ' '), ''), 'NA') AS trust
    FROM survey_responses WHERE RESPONSEID IN (SELECT response_id FROM done)
), pop AS (SELECT * FROM s WHERE grp IS NOT NULL AND trust IS NOT NULL),
levels(lvl, ord) AS (
    VALUES ('Highly trust', 1), ('Somewhat trust', 2), ('Neither trust nor distrust', 3),
           ('Somewhat distrust', 4), ('Highly distrust', 5)
), bases AS (SELECT grp, count(DISTINCT id) AS base FROM pop GROUP BY grp),
cells AS (SELECT grp, trust, count(DISTINCT id) AS n FROM pop GROUP BY grp, trust)
SELECT b.grp AS developer_role, l.lvl AS ai_trust_level, CAST(l.ord AS INTEGER) AS ai_trust_order,
       CAST(coalesce(c.n, 0) AS BIGINT) AS respondent_count, CAST(b.base AS BIGINT) AS role_respondent_count,
       ((coalesce(c.n, 0) * 20000 + b.base) // (2 * b.base))::DOUBLE / 10000 AS respondent_share_within_role
FROM bases b CROSS JOIN levels l LEFT JOIN cells c ON c.grp = b.grp AND c.trust = l.lvl
