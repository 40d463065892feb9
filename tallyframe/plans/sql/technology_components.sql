-- Connected components of the technology co-use graph (link: co-users >= half the smaller user count).
WITH RECURSIVE rels(cat, suffix, rel) AS (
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
h AS (SELECT response_id, category || '/' || technology AS node, category, technology FROM tul WHERE relation = 'have'),
nodes AS (SELECT node, category, technology, count(*) AS user_count FROM h GROUP BY ALL),
co AS (SELECT a.node AS a, b.node AS b, count(*) AS both_n
       FROM h a JOIN h b ON a.response_id = b.response_id AND a.node < b.node GROUP BY ALL),
edges AS (
    SELECT co.a, co.b FROM co JOIN nodes na ON na.node = co.a JOIN nodes nb ON nb.node = co.b
    WHERE co.both_n * 2 >= least(na.user_count, nb.user_count)
), und AS (SELECT a, b FROM edges UNION SELECT b, a FROM edges),
reach(node, other) AS (
    SELECT node, node FROM nodes
    UNION
    SELECT r.node, u.b FROM reach r JOIN und u ON r.other = u.a
), comp AS (SELECT node, min(other) AS component FROM reach GROUP BY node),
sizes AS (SELECT component, count(*) AS component_size FROM comp GROUP BY component)
SELECT n.category, n.technology, n.user_count, c.component, s.component_size
FROM nodes n JOIN comp c USING (node) JOIN sizes s USING (component)
