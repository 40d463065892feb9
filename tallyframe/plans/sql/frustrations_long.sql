-- Long AI-frustration rows: one per respondent and normalised option.
WITH cells AS (
    SELECT RESPONSEID AS response_id,
           string_split(NULLIF(NULLIF(trim(AIFRUSTRATION, ' '), ''), 'NA'), ';') AS parts
    FROM survey_responses
    WHERE NULLIF(NULLIF(trim(AIFRUSTRATION, ' '), ''), 'NA') IS NOT NULL
), tokens AS (
    SELECT response_id, trim(parts[pos], ' ') AS tok, pos
    FROM cells, range(1, len(parts) + 1) r(pos)
)
SELECT response_id,
       CASE WHEN tok = 'Other (write in):' THEN 'Other' ELSE tok END AS ai_frustration,
       CAST(min(pos) AS INTEGER) AS frustration_position,
       CAST(count(*) AS BIGINT) AS source_selection_count
FROM tokens
WHERE tok <> ''
GROUP BY 1, 2
