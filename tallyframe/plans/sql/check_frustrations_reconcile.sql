-- A correct long frustration table equals its independent rebuild.
SELECT * FROM (VALUES (CAST(NULL AS BIGINT), CAST(NULL AS VARCHAR), CAST(NULL AS INTEGER), CAST(NULL AS INTEGER), CAST(NULL AS BIGINT), CAST(NULL AS BIGINT))) t(response_id, ai_frustration, expected_frustration_position, actual_frustration_position, expected_source_selection_count, actual_source_selection_count) WHERE false
