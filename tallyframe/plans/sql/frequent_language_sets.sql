-- Frequent sets of one to three languages with support at least max(1, ceil(0.01 T)).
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
h AS (SELECT response_id, technology AS t FROM tul WHERE category = 'LANGUAGE' AND relation = 'have'),
total AS (SELECT count(DISTINCT response_id) AS n FROM h),
thr AS (SELECT greatest(1, CAST(ceil(0.01 * n) AS BIGINT)) AS k FROM total),
s1 AS (SELECT [t] AS itemset, count(*) AS c FROM h GROUP BY t),
s2 AS (SELECT [a.t, b.t] AS itemset, count(*) AS c FROM h a JOIN h b ON a.response_id = b.response_id AND a.t < b.t GROUP BY a.t, b.t),
s3 AS (SELECT [a.t, b.t, c.t] AS itemset, count(*) AS c
       FROM h a JOIN h b ON a.response_id = b.response_id AND a.t < b.t
                JOIN h c ON a.response_id = c.response_id AND b.t < c.t
       GROUP BY a.t, b.t, c.t),
alls AS (SELECT * FROM s1 UNION ALL SELECT * FROM s2 UNION ALL SELECT * FROM s3)
SELECT itemset, CAST(len(itemset) AS INTEGER) AS set_size, c AS support_count,
       ((c * 20000 + (SELECT n FROM total)) // (2 * (SELECT n FROM total)))::DOUBLE / 10000 AS support_share
FROM alls WHERE c >= (SELECT k FROM thr)
