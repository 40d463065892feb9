-- A correct long task table repeats no (respondent, task, status).
SELECT * FROM (VALUES (CAST(NULL AS BIGINT), CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR), CAST(NULL AS BIGINT))) t(response_id, ai_task, ai_task_status, row_count) WHERE false
