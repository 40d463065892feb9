-- Per raw column: answered rows, rows answered together with trust, and the answer share.
WITH total AS (SELECT count(*) AS n FROM survey_responses),
cells AS (
    SELECT name AS column_name,
           NULLIF(NULLIF(trim(value, ' '), ''), 'NA') IS NOT NULL AS answered,
           trust_answered
    FROM (UNPIVOT (SELECT * EXCLUDE (RESPONSEID),
                          NULLIF(NULLIF(trim(AIACC, ' '), ''), 'NA') IS NOT NULL AS trust_answered
                   FROM survey_responses)
          ON COLUMNS(* EXCLUDE (trust_answered)) INTO NAME name VALUE value)
)
SELECT column_name,
       count(*) FILTER (WHERE answered) AS answered_rows,
       count(*) FILTER (WHERE answered AND trust_answered) AS answered_with_trust,
       ((count(*) FILTER (WHERE answered) * 20000 + (SELECT n FROM total)) // (2 * (SELECT n FROM total)))::DOUBLE / 10000
           AS answer_share
FROM cells
GROUP BY column_name
