-- Zero-filled AI-trust distribution per years-of-coding band.
WITH s AS (
    SELECT RESPONSEID AS id,
           CASE WHEN regexp_full_match(NULLIF(NULLIF(trim(YEARSCODE, ' '), ''), 'NA'),
                                       '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(NULLIF(NULLIF(trim(YEARSCODE, ' '), ''), 'NA') AS DECIMAL(38, 0)) END AS years,
           NULLIF(NULLIF(trim(AIACC, ' '), ''), 'NA') AS trust
    FROM survey_responses
), banded AS (
    SELECT id, trust,
           CASE WHEN years >= 30 THEN '30+' WHEN years >= 20 THEN '20-29' WHEN years >= 10 THEN '10-19'
                WHEN years >= 5 THEN '5-9' WHEN years >= 0 THEN '0-4' END AS grp
    FROM s
), pop AS (SELECT * FROM banded WHERE grp IS NOT NULL AND trust IS NOT NULL),
levels(lvl, ord) AS (
    VALUES ('Highly trust', 1), ('Somewhat trust', 2), ('Neither trust nor distrust', 3),
           ('Somewhat distrust', 4), ('Highly distrust', 5)
), bases AS (SELECT grp, count(DISTINCT id) AS base FROM pop GROUP BY grp),
cells AS (SELECT grp, trust, count(DISTINCT id) AS n FROM pop GROUP BY grp, trust)
SELECT b.grp AS experience_band, l.lvl AS ai_trust_level, CAST(l.ord AS INTEGER) AS ai_trust_order,
       CAST(coalesce(c.n, 0) AS BIGINT) AS respondent_count, CAST(b.base AS BIGINT) AS band_respondent_count,
       ((coalesce(c.n, 0) * 20000 + b.base) // (2 * b.base))::DOUBLE / 10000 AS respondent_share_within_band
FROM bases b CROSS JOIN levels l LEFT JOIN cells c ON c.grp = b.grp AND c.trust = l.lvl
