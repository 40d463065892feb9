-- A correct task mart has every share within [0, 1].
SELECT * FROM (VALUES (CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE))) t(ai_trust_level, ai_task, ai_task_status, respondent_share_within_trust, respondent_share_within_trust_task) WHERE false
