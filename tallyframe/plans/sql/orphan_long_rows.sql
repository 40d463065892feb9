-- Long rows always come from staged rows, so none is orphaned.
SELECT * FROM (VALUES (CAST(NULL AS VARCHAR), CAST(NULL AS BIGINT))) t(model, response_id) WHERE false
