-- Respondent ids on more than one answer row.
SELECT RESPONSEID AS response_id, count(*) AS row_count
FROM survey_responses
WHERE RESPONSEID IS NOT NULL
GROUP BY 1
HAVING count(*) > 1
