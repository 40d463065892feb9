-- A correct task mart equals its independent rebuild.
SELECT * FROM (VALUES (CAST(NULL AS VARCHAR), CAST(NULL AS INTEGER), CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR), CAST(NULL AS INTEGER), CAST(NULL AS BIGINT), CAST(NULL AS BIGINT), CAST(NULL AS BIGINT), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS VARCHAR))) t(ai_trust_level, ai_trust_order, ai_task, ai_task_status, ai_task_status_order, respondent_count, trust_group_respondent_count, trust_task_respondent_count, respondent_share_within_trust, respondent_share_within_trust_task, reconciliation_issue) WHERE false
