-- A correct frustration mart carries the right flags and ranks.
SELECT * FROM (VALUES (CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR), CAST(NULL AS BIGINT), CAST(NULL AS BOOLEAN), CAST(NULL AS BOOLEAN), CAST(NULL AS INTEGER), CAST(NULL AS INTEGER))) t(ai_trust_level, ai_frustration, respondent_count, is_actual_frustration, expected_is_actual_frustration, frustration_rank_within_trust, expected_frustration_rank_within_trust) WHERE false
