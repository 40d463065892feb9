-- Job satisfaction score summary per remote-work arrangement.
WITH s AS (
    SELECT NULLIF(NULLIF(trim(REMOTEWORK, ' '), ''), 'NA') AS remote_work,
           CASE WHEN regexp_full_match(NULLIF(NULLIF(trim(JOBSAT, ' '), ''), 'NA'),
                                       '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(NULLIF(NULLIF(trim(JOBSAT, ' '), ''), 'NA') AS DECIMAL(38, 0)) END AS score
    FROM survey_responses
)
SELECT remote_work, count(*) AS staged_rows, count(score) AS scored_rows,
       avg(CAST(score AS DOUBLE)) AS mean_score, min(score) AS min_score, max(score) AS max_score
FROM s GROUP BY remote_work
