-- Per technology: users, wanters, admirers among users, admired share and desired share.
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
per AS (
    SELECT category, technology, response_id,
           max(CASE WHEN relation = 'have' THEN 1 ELSE 0 END) AS h,
           max(CASE WHEN relation = 'want' THEN 1 ELSE 0 END) AS w,
           max(CASE WHEN relation = 'admired' THEN 1 ELSE 0 END) AS a
    FROM tul GROUP BY ALL
), c AS (
    SELECT category, technology, sum(h) AS used_count, sum(w) AS wanted_count, sum(h * a) AS admired_count
    FROM per GROUP BY ALL
), wb AS (
    SELECT category, count(DISTINCT response_id) AS wb FROM tul WHERE relation = 'want' GROUP BY category
)
SELECT category, technology, CAST(used_count AS BIGINT) AS used_count, CAST(wanted_count AS BIGINT) AS wanted_count,
       CAST(admired_count AS BIGINT) AS admired_count,
       CASE WHEN used_count > 0 THEN ((admired_count * 20000 + used_count) // (2 * used_count))::DOUBLE / 10000 END
           AS admired_share,
       CASE WHEN wb > 0 THEN ((wanted_count * 20000 + wb) // (2 * wb))::DOUBLE / 10000 END AS desired_share
FROM c LEFT JOIN wb USING (category)
