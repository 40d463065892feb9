-- Free-text answers and text typed after 'Other (write in):' in the frustration list.
WITH free AS (
    SELECT RESPONSEID AS response_id, name AS column_name, CAST(NULL AS INTEGER) AS position,
           NULLIF(NULLIF(trim(value, ' '), ''), 'NA') AS text
    FROM (UNPIVOT (SELECT * FROM survey_responses) ON COLUMNS(* EXCLUDE (RESPONSEID))
          INTO NAME name VALUE value) u
    WHERE name IN (SELECT column_name FROM question_catalog WHERE question_type = 'free_text')
), cells AS (
    SELECT RESPONSEID AS response_id,
           string_split(NULLIF(NULLIF(trim(AIFRUSTRATION, ' '), ''), 'NA'), ';') AS parts
    FROM survey_responses
    WHERE NULLIF(NULLIF(trim(AIFRUSTRATION, ' '), ''), 'NA') IS NOT NULL
), toks AS (
    SELECT response_id, CAST(pos AS INTEGER) AS position, trim(parts[pos], ' ') AS tok
    FROM cells, range(1, len(parts) + 1) r(pos)
), inline AS (
    SELECT response_id, 'AIFRUSTRATION' AS column_name, position,
           trim(substr(tok, length('Other (write in):') + 1), ' ') AS text
    FROM toks
    WHERE starts_with(tok, 'Other (write in):') AND length(tok) > length('Other (write in):')
)
SELECT * FROM free WHERE text IS NOT NULL AND text <> ''
UNION ALL
SELECT * FROM inline WHERE text <> ''
