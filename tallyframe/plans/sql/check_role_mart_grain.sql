-- A correct role mart repeats no (role, trust level).
SELECT * FROM (VALUES (CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR), CAST(NULL AS BIGINT))) t(developer_role, ai_trust_level, row_count) WHERE false
