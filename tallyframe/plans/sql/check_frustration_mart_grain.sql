-- A correct frustration mart repeats no (trust level, option).
SELECT * FROM (VALUES (CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR), CAST(NULL AS BIGINT))) t(ai_trust_level, ai_frustration, row_count) WHERE false
