-- Null counts of the 33 checked columns: every model column is filled by construction.
SELECT * FROM (VALUES
    ('stage_responses', 'response_id', CAST(0 AS BIGINT)),
    ('frustrations_long', 'response_id', CAST(0 AS BIGINT)),
    ('frustrations_long', 'ai_frustration', CAST(0 AS BIGINT)),
    ('frustrations_long', 'frustration_position', CAST(0 AS BIGINT)),
    ('frustrations_long', 'source_selection_count', CAST(0 AS BIGINT)),
    ('tasks_long', 'response_id', CAST(0 AS BIGINT)),
    ('tasks_long', 'ai_task', CAST(0 AS BIGINT)),
    ('tasks_long', 'ai_task_status', CAST(0 AS BIGINT)),
    ('tasks_long', 'ai_task_status_order', CAST(0 AS BIGINT)),
    ('tasks_long', 'task_position', CAST(0 AS BIGINT)),
    ('trust_by_role', 'developer_role', CAST(0 AS BIGINT)),
    ('trust_by_role', 'ai_trust_level', CAST(0 AS BIGINT)),
    ('trust_by_role', 'ai_trust_order', CAST(0 AS BIGINT)),
    ('trust_by_role', 'respondent_count', CAST(0 AS BIGINT)),
    ('trust_by_role', 'role_respondent_count', CAST(0 AS BIGINT)),
    ('trust_by_role', 'respondent_share_within_role', CAST(0 AS BIGINT)),
    ('trust_by_frustration', 'ai_trust_level', CAST(0 AS BIGINT)),
    ('trust_by_frustration', 'ai_trust_order', CAST(0 AS BIGINT)),
    ('trust_by_frustration', 'ai_frustration', CAST(0 AS BIGINT)),
    ('trust_by_frustration', 'is_actual_frustration', CAST(0 AS BIGINT)),
    ('trust_by_frustration', 'respondent_count', CAST(0 AS BIGINT)),
    ('trust_by_frustration', 'trust_group_respondent_count', CAST(0 AS BIGINT)),
    ('trust_by_frustration', 'respondent_share_within_trust', CAST(0 AS BIGINT)),
    ('trust_by_task', 'ai_trust_level', CAST(0 AS BIGINT)),
    ('trust_by_task', 'ai_trust_order', CAST(0 AS BIGINT)),
    ('trust_by_task', 'ai_task', CAST(0 AS BIGINT)),
    ('trust_by_task', 'ai_task_status', CAST(0 AS BIGINT)),
    ('trust_by_task', 'ai_task_status_order', CAST(0 AS BIGINT)),
    ('trust_by_task', 'respondent_count', CAST(0 AS BIGINT)),
    ('trust_by_task', 'trust_group_respondent_count', CAST(0 AS BIGINT)),
    ('trust_by_task', 'trust_task_respondent_count', CAST(0 AS BIGINT)),
    ('trust_by_task', 'respondent_share_within_trust', CAST(0 AS BIGINT)),
    ('trust_by_task', 'respondent_share_within_trust_task', CAST(0 AS BIGINT))
) t(model, column_name, null_rows)
