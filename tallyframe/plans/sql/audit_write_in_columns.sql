-- Staged columns related to AI frustrations: with the standard staging, only ai_frustrations.
SELECT 'ai_frustrations' AS column_name, 'string' AS data_type, 142 AS ordinal_position,
       'primary multi-select field' AS column_role,
       count(NULLIF(NULLIF(trim(AIFRUSTRATION, ' '), ''), 'NA')) AS filled_rows
FROM survey_responses
