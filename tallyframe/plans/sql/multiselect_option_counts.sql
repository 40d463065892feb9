-- Per multi-select question and observed option: respondents, answering respondents, share, offered.
WITH cells AS (
    SELECT RESPONSEID AS id, name AS column_name, NULLIF(NULLIF(trim(value, ' '), ''), 'NA') AS cell
    FROM (UNPIVOT (SELECT * FROM survey_responses) ON COLUMNS(* EXCLUDE (RESPONSEID))
          INTO NAME name VALUE value)
    WHERE name IN (SELECT column_name FROM question_catalog WHERE question_type = 'multi_select')
), answered AS (
    SELECT column_name, count(DISTINCT id) AS answered_count FROM cells WHERE cell IS NOT NULL GROUP BY 1
), toks AS (
    SELECT id, column_name, trim(unnest(string_split(cell, ';')), ' ') AS option
    FROM cells WHERE cell IS NOT NULL
), counts AS (
    SELECT column_name, option, count(DISTINCT id) AS respondent_count
    FROM toks WHERE option <> '' GROUP BY 1, 2
)
SELECT c.column_name, c.option, c.respondent_count, a.answered_count,
       ((c.respondent_count * 20000 + a.answered_count) // (2 * a.answered_count))::DOUBLE / 10000 AS share,
       EXISTS (SELECT 1 FROM answer_options o WHERE o.column_name = c.column_name AND o.option_label = c.option)
           AS offered
FROM counts c JOIN answered a USING (column_name)
