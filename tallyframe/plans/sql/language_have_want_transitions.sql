-- Respondents who used one language and want to work with another (or the same).
WITH rels(cat, suffix, rel) AS (
    SELECT c.cat, r.suffix, r.rel
    FROM (VALUES ('LANGUAGE'), ('DATABASE'), ('PLATFORM'), ('WEBFRAME'), ('DEVENVS'), ('SOTAGS'),
                 ('OFFICESTACKASYNC'), ('COMMPLATFORM'), ('AIMODELS')) c(cat),
         (VALUES ('HAVEWORKEDWITH', 'have'), ('WANTTOWORKWITH', 'want'), ('ADMIRED', 'admired')) r(suffix, rel)
), cells AS (
    SELECT RESPONSEID AS response_id, name, NULLIF(NULLIF(trim(value, ' '), ''), 'NA') AS cell
    FROM (UNPIVOT (SELECT * FROM survey_responses) ON COLUMNS(* EXCLUDE (RESPONSEID))
          INTO NAME name VALUE value)
), usage AS (
    SELECT DISTINCT response_id, rels.cat AS category, rels.rel AS relation,
           trim(unnest(string_split(cell, ';')), ' ') AS technology
    FROM cells JOIN rels ON cells.name = rels.cat || rels.suffix
    WHERE cell IS NOT NULL
), tul AS (SELECT * FROM usage WHERE technology <> ''),
h AS (SELECT response_id, technology FROM tul WHERE category = 'LANGUAGE' AND relation = 'have'),
w AS (SELECT response_id, technology FROM tul WHERE category = 'LANGUAGE' AND relation = 'want'),
t AS (
    SELECT h.technology AS from_language, w.technology AS to_language, count(*) AS n
    FROM h JOIN w USING (response_id) GROUP BY ALL
), users AS (SELECT technology AS from_language, count(*) AS u FROM h GROUP BY 1)
SELECT from_language, to_language, n AS respondent_count, u AS from_user_count,
       ((n * 20000 + u) // (2 * u))::DOUBLE / 10000 AS share_of_from_users
FROM t JOIN users USING (from_language)
