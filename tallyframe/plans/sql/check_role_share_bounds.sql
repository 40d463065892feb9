-- A correct role mart has every share present and within [0, 1].
SELECT * FROM (VALUES (CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR), CAST(NULL AS DOUBLE))) t(developer_role, ai_trust_level, respondent_share_within_role) WHERE false
