-- Answer coverage of trust, frustrations, task matrix and role, and overlaps with trust.
WITH s AS (
    SELECT NULLIF(NULLIF(trim(AIACC, ' '), ''), 'NA') IS NOT NULL AS t,
           NULLIF(NULLIF(trim(AIFRUSTRATION, ' '), ''), 'NA') IS NOT NULL AS f,
           coalesce(NULLIF(NULLIF(trim(AITOOLCURRENTLYPARTIALLYAI, ' '), ''), 'NA'),
                    NULLIF(NULLIF(trim(AITOOLDONTPLANTOUSEAIFORTHISTASK, ' '), ''), 'NA'),
                    NULLIF(NULLIF(trim(AITOOLPLANTOPARTIALLYUSEAI, ' '), ''), 'NA'),
                    NULLIF(NULLIF(trim(AITOOLPLANTOMOSTLYUSEAI, ' '), ''), 'NA'),
                    NULLIF(NULLIF(trim(AITOOLCURRENTLYMOSTLYAI, ' '), ''), 'NA')) IS NOT NULL AS k,
           NULLIF(NULLIF(trim(DEVTYPE, ' '), ''), 'NA') IS NOT NULL AS r
    FROM survey_responses
)
SELECT count(*) AS total_respondents,
       count(*) FILTER (WHERE t) AS ai_trust_answers,
       count(*) FILTER (WHERE f) AS ai_frustration_answers,
       count(*) FILTER (WHERE k) AS ai_task_delegation_answers,
       count(*) FILTER (WHERE r) AS developer_role_answers,
       count(*) FILTER (WHERE t AND f) AS trust_frustration_overlap,
       count(*) FILTER (WHERE t AND k) AS trust_task_delegation_overlap,
       count(*) FILTER (WHERE t AND r) AS trust_role_overlap
FROM s
