-- Yearly USD compensation per role: respondents, values, lower median, minimum and maximum.
WITH v AS (
    SELECT DISTINCT RESPONSEID AS id, NULLIF(NULLIF(trim(DEVTYPE, ' '), ''), 'NA') AS role,
           CASE WHEN regexp_full_match(NULLIF(NULLIF(trim(CONVERTEDCOMPYEARLY, ' '), ''), 'NA'),
                                       '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(NULLIF(NULLIF(trim(CONVERTEDCOMPYEARLY, ' '), ''), 'NA') AS DECIMAL(38, 2)) END AS value
    FROM survey_responses
), p AS (SELECT * FROM v WHERE role IS NOT NULL AND value > 0),
ranked AS (
    SELECT role, value, row_number() OVER (PARTITION BY role ORDER BY value) AS rn, count(*) OVER (PARTITION BY role) AS n
    FROM p
)
SELECT role AS developer_role, count(DISTINCT p.id) AS respondents, count(*) AS value_count,
       (SELECT min(value) FROM ranked r WHERE r.role = p.role AND r.rn >= (r.n + 1) // 2) AS median_usd,
       min(value) AS min_usd, max(value) AS max_usd
FROM p GROUP BY role
