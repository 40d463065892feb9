-- Filled numeric cells that do not convert to a number.
WITH cols AS (
    SELECT column_name,
           CASE WHEN column_name IN ('COMPTOTAL', 'CONVERTEDCOMPYEARLY') THEN 2 ELSE 0 END AS scale
    FROM question_catalog
    WHERE question_type = 'numeric_entry'
       OR (question_type = 'rank_order' AND column_name NOT LIKE 'SO\_ACTIONS\_%' ESCAPE '\')
), cells AS (
    SELECT RESPONSEID AS response_id, name AS column_name, value AS raw_value
    FROM (UNPIVOT (SELECT * FROM survey_responses) ON COLUMNS(* EXCLUDE (RESPONSEID))
          INTO NAME name VALUE value)
), c AS (
    SELECT cells.*, cols.scale, NULLIF(NULLIF(trim(raw_value, ' '), ''), 'NA') AS cleaned
    FROM cells JOIN cols USING (column_name)
)
SELECT response_id, column_name, raw_value
FROM c
WHERE cleaned IS NOT NULL
  AND (NOT regexp_full_match(cleaned, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
       OR (scale = 0 AND TRY_CAST(cleaned AS DECIMAL(38, 0)) IS NULL)
       OR (scale = 2 AND TRY_CAST(cleaned AS DECIMAL(38, 2)) IS NULL))
