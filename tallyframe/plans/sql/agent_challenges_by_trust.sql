-- Agreement with AI-agent challenge statements per trust level, with two shares.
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
    SELECT response_id, lvl, ord, trim(parts[pos], ' ') AS tok
    FROM cells, range(1, len(parts) + 1) r(pos) WHERE parts IS NOT NULL
), long AS (
    SELECT DISTINCT response_id, CASE WHEN tok = 'Other (write in):' THEN 'Other' ELSE tok END AS st, lvl, ord
    FROM toks WHERE tok <> ''
), levels(tl, tord) AS (
    VALUES ('Highly trust', 1), ('Somewhat trust', 2), ('Neither trust nor distrust', 3),
           ('Somewhat distrust', 4), ('Highly distrust', 5)
), trust AS (
    SELECT DISTINCT RESPONSEID AS response_id, l.tl, l.tord
    FROM survey_responses JOIN levels l ON NULLIF(NULLIF(trim(AIACC, ' '), ''), 'NA') = l.tl
), j AS (SELECT * FROM long JOIN trust USING (response_id)),
gb AS (SELECT tl, count(DISTINCT response_id) AS g FROM j GROUP BY tl),
sb AS (SELECT tl, st, count(DISTINCT response_id) AS b FROM j GROUP BY tl, st),
c AS (SELECT tl, tord, st, lvl, ord, count(DISTINCT response_id) AS n FROM j GROUP BY ALL)
SELECT c.tl AS ai_trust_level, CAST(c.tord AS INTEGER) AS ai_trust_order, c.st AS statement,
       c.lvl AS agreement_level, CAST(c.ord AS INTEGER) AS agreement_order, c.n AS respondent_count,
       gb.g AS trust_group_respondent_count, sb.b AS trust_statement_respondent_count,
       ((c.n * 20000 + gb.g) // (2 * gb.g))::DOUBLE / 10000 AS respondent_share_within_trust,
       ((c.n * 20000 + sb.b) // (2 * sb.b))::DOUBLE / 10000 AS respondent_share_within_trust_statement
FROM c JOIN gb USING (tl) JOIN sb USING (tl, st)
