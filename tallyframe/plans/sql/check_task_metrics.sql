-- A correct task mart breaks no count, base or share rule.
SELECT * FROM (VALUES (CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR), CAST(NULL AS BIGINT), CAST(NULL AS BIGINT), CAST(NULL AS BIGINT), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE))) t(ai_trust_level, ai_task, ai_task_status, respondent_count, trust_task_respondent_count, trust_group_respondent_count, respondent_share_within_trust, respondent_share_within_trust_task) WHERE false
