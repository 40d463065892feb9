-- Distinct respondents per rank group, option column and position given.
WITH groups(rank_group, option_column) AS (
    VALUES
    ('TECHENDORSE', 'TECHENDORSE_1'),
    ('TECHENDORSE', 'TECHENDORSE_2'),
    ('TECHENDORSE', 'TECHENDORSE_3'),
    ('TECHENDORSE', 'TECHENDORSE_4'),
    ('TECHENDORSE', 'TECHENDORSE_5'),
    ('TECHENDORSE', 'TECHENDORSE_6'),
    ('TECHENDORSE', 'TECHENDORSE_7'),
    ('TECHENDORSE', 'TECHENDORSE_8'),
    ('TECHENDORSE', 'TECHENDORSE_9'),
    ('TECHENDORSE', 'TECHENDORSE_13'),
    ('TECHOPPOSE', 'TECHOPPOSE_1'),
    ('TECHOPPOSE', 'TECHOPPOSE_2'),
    ('TECHOPPOSE', 'TECHOPPOSE_3'),
    ('TECHOPPOSE', 'TECHOPPOSE_5'),
    ('TECHOPPOSE', 'TECHOPPOSE_7'),
    ('TECHOPPOSE', 'TECHOPPOSE_9'),
    ('TECHOPPOSE', 'TECHOPPOSE_11'),
    ('TECHOPPOSE', 'TECHOPPOSE_13'),
    ('TECHOPPOSE', 'TECHOPPOSE_16'),
    ('TECHOPPOSE', 'TECHOPPOSE_15'),
    ('JOBSATPOINTS', 'JOBSATPOINTS_1'),
    ('JOBSATPOINTS', 'JOBSATPOINTS_2'),
    ('JOBSATPOINTS', 'JOBSATPOINTS_3'),
    ('JOBSATPOINTS', 'JOBSATPOINTS_4'),
    ('JOBSATPOINTS', 'JOBSATPOINTS_5'),
    ('JOBSATPOINTS', 'JOBSATPOINTS_6'),
    ('JOBSATPOINTS', 'JOBSATPOINTS_7'),
    ('JOBSATPOINTS', 'JOBSATPOINTS_8'),
    ('JOBSATPOINTS', 'JOBSATPOINTS_9'),
    ('JOBSATPOINTS', 'JOBSATPOINTS_10'),
    ('JOBSATPOINTS', 'JOBSATPOINTS_11'),
    ('JOBSATPOINTS', 'JOBSATPOINTS_13'),
    ('JOBSATPOINTS', 'JOBSATPOINTS_14'),
    ('JOBSATPOINTS', 'JOBSATPOINTS_16'),
    ('JOBSATPOINTS', 'JOBSATPOINTS_15'),
    ('SO_ACTIONS', 'SO_ACTIONS_1'),
    ('SO_ACTIONS', 'SO_ACTIONS_16'),
    ('SO_ACTIONS', 'SO_ACTIONS_3'),
    ('SO_ACTIONS', 'SO_ACTIONS_4'),
    ('SO_ACTIONS', 'SO_ACTIONS_5'),
    ('SO_ACTIONS', 'SO_ACTIONS_6'),
    ('SO_ACTIONS', 'SO_ACTIONS_9'),
    ('SO_ACTIONS', 'SO_ACTIONS_7'),
    ('SO_ACTIONS', 'SO_ACTIONS_10'),
    ('SO_ACTIONS', 'SO_ACTIONS_15')
), cells AS (
    SELECT RESPONSEID AS response_id, name AS option_column, NULLIF(NULLIF(trim(value, ' '), ''), 'NA') AS cleaned
    FROM (UNPIVOT (SELECT * FROM survey_responses) ON COLUMNS(* EXCLUDE (RESPONSEID))
          INTO NAME name VALUE value)
), ranks AS (
    SELECT g.rank_group, c.option_column, c.response_id,
           CASE WHEN regexp_full_match(cleaned, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(cleaned AS DECIMAL(38, 0)) END AS rank_position
    FROM cells c JOIN groups g USING (option_column)
)
SELECT rank_group, option_column, rank_position, count(DISTINCT response_id) AS respondent_count
FROM ranks WHERE rank_position IS NOT NULL GROUP BY ALL
