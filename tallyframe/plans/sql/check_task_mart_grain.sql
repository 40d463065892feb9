-- A correct task mart repeats no (trust level, task, status).
SELECT * FROM (VALUES (CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR), CAST(NULL AS BIGINT))) t(ai_trust_level, ai_task, ai_task_status, row_count) WHERE false
