WITH cells AS (UNPIVOT survey_responses ON COLUMNS(* EXCLUDE (RESPONSEID)) INTO NAME column_name VALUE answer),
merged AS (
  SELECT RESPONSEID AS id, column_name, min(trim(answer, ' ')) AS answer
  FROM cells WHERE trim(answer, ' ') NOT IN ('', 'NA') GROUP BY ALL
),
people AS (
  SELECT id, answer IN ('Highly trust', 'Somewhat trust') AS trusting FROM merged
  WHERE column_name = 'AIACC'
    AND answer IN ('Highly trust', 'Somewhat trust', 'Neither trust nor distrust', 'Somewhat distrust', 'Highly distrust')
),
questions AS (
  SELECT column_name, question_type FROM question_catalog
  WHERE question_type IN ('single_choice', 'multi_select') AND column_name <> 'AIACC'
),
answered AS (
  SELECT column_name, question_type, id, trusting, answer
  FROM merged JOIN people USING (id) JOIN questions USING (column_name)
),
chosen AS (
  SELECT DISTINCT column_name, id, trusting,
         trim(unnest(CASE WHEN question_type = 'single_choice' THEN [answer] ELSE string_split(answer, ';') END), ' ') AS option_label
  FROM answered
),
by_option AS (SELECT column_name, option_label, count(*) AS n, count(*) FILTER (trusting) AS t FROM chosen GROUP BY ALL),
by_question AS (SELECT column_name, count(*) AS n, count(*) FILTER (trusting) AS t FROM answered GROUP BY ALL),
both_groups AS (
  SELECT o.column_name, o.option_label, coalesce(c.n, 0) AS n1, coalesce(c.t, 0) AS t1,
         coalesce(q.n, 0) - coalesce(c.n, 0) AS n2, coalesce(q.t, 0) - coalesce(c.t, 0) AS t2
  FROM (SELECT DISTINCT column_name, option_label FROM answer_options) o
  JOIN questions USING (column_name)
  LEFT JOIN by_option c ON c.column_name = o.column_name AND c.option_label = o.option_label
  LEFT JOIN by_question q ON q.column_name = o.column_name
),
shares AS (SELECT *, (t1 + t2) / nullif(n1 + n2, 0) AS p FROM both_groups)
SELECT column_name, option_label, n1 AS chooser_count, n2 AS other_count,
       (2 * 10000 * t1 + n1) // nullif(2 * n1, 0) / 10000.0 AS chooser_trust_share,
       (2 * 10000 * t2 + n2) // nullif(2 * n2, 0) / 10000.0 AS other_trust_share,
       round((t1 / nullif(n1, 0) - t2 / nullif(n2, 0)) / nullif(sqrt(p * (1 - p) * (1 / nullif(n1, 0) + 1 / nullif(n2, 0))), 0), 4) AS z_score
FROM shares
