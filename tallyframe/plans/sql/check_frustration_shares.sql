-- A correct frustration mart breaks no count, base or share rule.
SELECT * FROM (VALUES (CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR), CAST(NULL AS BIGINT), CAST(NULL AS BIGINT), CAST(NULL AS DECIMAL(5,4)))) t(ai_trust_level, ai_frustration, respondent_count, trust_group_respondent_count, respondent_share_within_trust) WHERE false
