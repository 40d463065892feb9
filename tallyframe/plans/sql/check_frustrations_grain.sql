-- A correct long frustration table repeats no (respondent, option).
SELECT * FROM (VALUES (CAST(NULL AS BIGINT), CAST(NULL AS VARCHAR), CAST(NULL AS BIGINT))) t(response_id, ai_frustration, row_count) WHERE false
