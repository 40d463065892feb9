-- Values outside their allowed lists (only staged labels and raw frustration tokens can be outside).
WITH s AS (
    SELECT NULLIF(NULLIF(trim(PURCHASEINFLUENCE, ' '), ''), 'NA') AS purchase_influence,
           NULLIF(NULLIF(trim(TECHENDORSEINTRO, ' '), ''), 'NA') AS technology_selection_context,
           NULLIF(NULLIF(trim(AIACC, ' '), ''), 'NA') AS ai_trust_level
    FROM survey_responses
), fcells AS (
    SELECT RESPONSEID AS response_id,
           string_split(NULLIF(NULLIF(trim(AIFRUSTRATION, ' '), ''), 'NA'), ';') AS parts
    FROM survey_responses
    WHERE NULLIF(NULLIF(trim(AIFRUSTRATION, ' '), ''), 'NA') IS NOT NULL
), ftoks AS (
    SELECT response_id, trim(parts[pos], ' ') AS tok FROM fcells, range(1, len(parts) + 1) r(pos)
), fl AS (
    SELECT response_id, CASE WHEN tok = 'Other (write in):' THEN 'Other' ELSE tok END AS opt, count(*) AS n
    FROM ftoks WHERE tok <> '' GROUP BY 1, 2
), bad AS (
    SELECT 'stage_responses' AS model, 'purchase_influence' AS column_name, purchase_influence AS bad_value FROM s
    WHERE purchase_influence NOT IN (
        'No',
        'Yes, I influenced the purchase of a substantial addition to the tech stack',
        'Yes, I influenced the purchase of a tool that more than five colleagues use but it is not a substantial addition to the tech stack',
        'Yes, I endorsed a tool that was open-source and is currently used by more than just myself but no purchase was made',
        'Yes, I endorsed a tool that was ultimately not purchased or used at my organization')
    UNION ALL
    SELECT 'stage_responses', 'technology_selection_context', technology_selection_context FROM s
    WHERE technology_selection_context NOT IN ('Work', 'School', 'Personal Project')
    UNION ALL
    SELECT 'stage_responses', 'ai_trust_level', ai_trust_level FROM s
    WHERE ai_trust_level NOT IN ('Highly trust', 'Somewhat trust', 'Neither trust nor distrust',
                                 'Somewhat distrust', 'Highly distrust')
    UNION ALL
    SELECT 'frustrations_long', 'ai_frustration', opt FROM fl
    WHERE opt NOT IN ('AI solutions that are almost right, but not quite',
                      'Debugging AI-generated code is more time-consuming',
                      'I’ve become less confident in my own problem-solving',
                      'It’s hard to understand how or why the code works',
                      'I don’t use AI tools regularly', 'I haven’t encountered any problems', 'Other')
    UNION ALL
    SELECT 'frustrations_long', 'source_selection_count', CAST(n AS VARCHAR) FROM fl WHERE n <> 1
)
SELECT model, column_name, bad_value, count(*) AS row_count FROM bad GROUP BY ALL
