"""Independent rebuilds of the long frustration table and the task mart, for reconciliation.

They are written as Spark SQL over the raw answer columns, with array
functions instead of the generic reshaping operators, so a mistake in one
formulation shows up as a difference instead of being shared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_CLEAN = "nullif(nullif(trim({c}), ''), 'NA')"

_FRUSTRATIONS = f"""
SELECT response_id, opt AS ai_frustration,
       CAST(min(pos) AS INT) AS frustration_position,
       CAST(count(*) AS BIGINT) AS source_selection_count
FROM (
    SELECT response_id,
           CASE WHEN trim(t.tok) = 'Other (write in):' THEN 'Other' ELSE trim(t.tok) END AS opt,
           t.pos AS pos
    FROM (
        SELECT response_id, split(cell, '[;]', -1) AS toks
        FROM (SELECT response_id, {_CLEAN.format(c='ai_frustrations')} AS cell FROM {{staged}})
        WHERE cell IS NOT NULL
    )
    LATERAL VIEW explode(transform(toks, (x, i) -> named_struct('tok', x, 'pos', i + 1))) z AS t
) WHERE length(opt) > 0
GROUP BY response_id, opt
"""


def rebuild_frustrations_long(spark: SparkSession, staged: DataFrame) -> DataFrame:
    """Expected long frustration rows, rebuilt from the staged answer cell."""
    return spark.sql(_FRUSTRATIONS, staged=staged)


_TASK_STATUS = (
    ("ai_tasks_currently_mostly_ai", "Currently mostly AI", 1),
    ("ai_tasks_currently_partially_ai", "Currently partially AI", 2),
    ("ai_tasks_plan_to_mostly_use", "Plan to mostly use AI", 3),
    ("ai_tasks_plan_to_partially_use", "Plan to partially use AI", 4),
    ("ai_tasks_do_not_plan_to_use", "Do not plan to use AI", 5),
)


def _status_cells() -> str:
    """A one-scan unpivot of the five status cells with Spark SQL's ``stack``."""
    args = ", ".join(f"'{label}', {order}, {_CLEAN.format(c=col)}" for col, label, order in _TASK_STATUS)
    return (
        f"SELECT response_id, status, status_order, cell FROM {{staged}} "
        f"LATERAL VIEW stack({len(_TASK_STATUS)}, {args}) s AS status, status_order, cell"
    )


def rebuild_trust_by_task(spark: SparkSession, staged: DataFrame) -> DataFrame:
    """Expected task mart, rebuilt from the staged answers with Spark SQL."""
    branches = _status_cells()
    q = f"""
    WITH cells AS ({branches}),
    toks AS (
        SELECT response_id, status, status_order, split(cell, '[;]', -1) AS parts
        FROM cells WHERE cell IS NOT NULL
    ),
    long AS (
        SELECT DISTINCT response_id, status, status_order,
               CASE WHEN trim(p) = 'Other (write in):' THEN 'Other' ELSE trim(p) END AS task
        FROM toks LATERAL VIEW explode(parts) e AS p
        WHERE length(trim(p)) > 0
    ),
    trust AS (
        SELECT DISTINCT response_id, ai_trust_level AS lvl,
               CAST(CASE ai_trust_level WHEN 'Highly trust' THEN 1 WHEN 'Somewhat trust' THEN 2
                    WHEN 'Neither trust nor distrust' THEN 3 WHEN 'Somewhat distrust' THEN 4
                    WHEN 'Highly distrust' THEN 5 END AS INT) AS ord
        FROM {{staged}}
        WHERE ai_trust_level IN ('Highly trust', 'Somewhat trust', 'Neither trust nor distrust',
                                 'Somewhat distrust', 'Highly distrust')
    ),
    j AS (SELECT /*+ MERGE(t) */ t.lvl, t.ord, l.task, l.status, l.status_order, l.response_id
          FROM long l JOIN trust t ON l.response_id = t.response_id),
    gb AS (SELECT lvl, count(DISTINCT response_id) AS gbase FROM j GROUP BY lvl),
    tb AS (SELECT lvl, task, count(DISTINCT response_id) AS tbase FROM j GROUP BY lvl, task),
    c AS (SELECT lvl, ord, task, status, status_order, count(DISTINCT response_id) AS n
          FROM j GROUP BY lvl, ord, task, status, status_order)
    SELECT /*+ MERGE(tb) */ c.lvl AS ai_trust_level, c.ord AS ai_trust_order, c.task AS ai_task,
           c.status AS ai_task_status, CAST(c.status_order AS INT) AS ai_task_status_order,
           CAST(c.n AS BIGINT) AS respondent_count, CAST(gb.gbase AS BIGINT) AS trust_group_respondent_count,
           CAST(tb.tbase AS BIGINT) AS trust_task_respondent_count,
           CAST(CAST((c.n * 20000 + gb.gbase) DIV (2 * gb.gbase) AS DECIMAL(20, 0)) / 10000 AS DOUBLE)
               AS respondent_share_within_trust,
           CAST(CAST((c.n * 20000 + tb.tbase) DIV (2 * tb.tbase) AS DECIMAL(20, 0)) / 10000 AS DOUBLE)
               AS respondent_share_within_trust_task
    FROM c JOIN gb ON c.lvl = gb.lvl JOIN tb ON c.lvl = tb.lvl AND c.task = tb.task
    """
    return spark.sql(q, staged=staged)


def rebuild_tasks_long(spark: SparkSession, staged: DataFrame) -> DataFrame:
    """Expected long task rows, rebuilt from the five staged status cells with Spark SQL."""
    branches = _status_cells()
    q = f"""
    WITH cells AS ({branches}),
    toks AS (
        SELECT response_id, status, status_order, split(cell, '[;]', -1) AS parts
        FROM cells WHERE cell IS NOT NULL
    )
    SELECT response_id,
           CASE WHEN trim(t.tok) = 'Other (write in):' THEN 'Other' ELSE trim(t.tok) END AS ai_task,
           status AS ai_task_status, CAST(status_order AS INT) AS ai_task_status_order,
           CAST(min(t.pos) AS INT) AS task_position
    FROM toks
    LATERAL VIEW explode(transform(parts, (x, i) -> named_struct('tok', x, 'pos', i + 1))) z AS t
    WHERE length(trim(t.tok)) > 0
    GROUP BY 1, 2, 3, 4
    """
    return spark.sql(q, staged=staged)
