-- Respondents who have worked with both languages of each pair.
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
pairs AS (
    SELECT a.technology AS technology_a, b.technology AS technology_b, count(*) AS n
    FROM h a JOIN h b ON a.response_id = b.response_id AND a.technology < b.technology
    GROUP BY ALL
), users AS (SELECT technology AS technology_a, count(*) AS u FROM h GROUP BY 1)
SELECT technology_a, technology_b, n AS pair_respondent_count, u AS a_user_count,
       ((n * 20000 + u) // (2 * u))::DOUBLE / 10000 AS share_of_a_users
FROM pairs JOIN users USING (technology_a)
