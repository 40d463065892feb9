-- Long AI-agent challenge rows: one per respondent, statement and agreement level.
WITH cells AS (
    SELECT RESPONSEID AS response_id, v.lvl, v.ord,
           string_split(NULLIF(NULLIF(trim(CASE v.ord
                WHEN 1 THEN AIAGENTCHALLENGESSTRONGLYAGREE WHEN 2 THEN AIAGENTCHALLENGESSOMEWHATAGREE
                WHEN 3 THEN AIAGENTCHALLENGESNEUTRAL WHEN 4 THEN AIAGENTCHALLENGESSOMEWHATDISAGREE
                ELSE AIAGENTCHALLENGESSTRONGLYDISAGREE END, ' '), ''), 'NA'), ';') AS parts
    FROM survey_responses,
         (VALUES ('Strongly agree', 1), ('Somewhat agree', 2), ('Neutral', 3),
                 ('Somewhat disagree', 4), ('Strongly disagree', 5)) v(lvl, ord)
), toks AS (
    SELECT response_id, lvl, ord, trim(parts[pos], ' ') AS tok, pos
    FROM cells, range(1, len(parts) + 1) r(pos) WHERE parts IS NOT NULL
)
SELECT response_id, CASE WHEN tok = 'Other (write in):' THEN 'Other' ELSE tok END AS statement,
       lvl AS agreement_level, CAST(ord AS INTEGER) AS agreement_order, CAST(min(pos) AS INTEGER) AS statement_position
FROM toks WHERE tok <> '' GROUP BY 1, 2, 3, 4
