-- Answers of closed single-choice questions that are not an offered label.
WITH cols AS (
    SELECT column_name FROM question_catalog
    WHERE question_type = 'single_choice' AND column_name NOT IN ('DEVTYPE', 'COUNTRY')
), cells AS (
    SELECT name AS column_name, NULLIF(NULLIF(trim(value, ' '), ''), 'NA') AS answer
    FROM (UNPIVOT (SELECT * EXCLUDE (RESPONSEID) FROM survey_responses)
          ON COLUMNS(*) INTO NAME name VALUE value)
), counted AS (
    SELECT c.column_name, c.answer, count(*) AS row_count
    FROM cells c JOIN cols USING (column_name)
    WHERE c.answer IS NOT NULL
    GROUP BY 1, 2
)
SELECT column_name, answer, row_count,
       EXISTS (SELECT 1 FROM answer_options o
               WHERE o.column_name = counted.column_name
                 AND regexp_replace(lower(o.option_label), ' +', ' ', 'g') = regexp_replace(lower(counted.answer), ' +', ' ', 'g'))
           AS matches_ignoring_case
FROM counted
WHERE NOT EXISTS (SELECT 1 FROM answer_options o
                  WHERE o.column_name = counted.column_name AND o.option_label = counted.answer)
