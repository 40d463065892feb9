-- Long technology usage rows: respondent, category, relation, technology.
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
), tul AS (SELECT * FROM usage WHERE technology <> '')
SELECT response_id, category, relation, technology FROM tul
