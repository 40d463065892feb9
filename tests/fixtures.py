"""Small hand-built answer tables with the awkward cases spelled out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tallyframe.plans.schema import STAGED_COLUMNS

RAW_SCHEMA = T.StructType(
    [T.StructField(raw, T.LongType() if kind == "id" else T.StringType()) for raw, _, kind in STAGED_COLUMNS]
)

A = "AI solutions that are almost right, but not quite"
B = "Debugging AI-generated code is more time-consuming"
N = "I haven’t encountered any problems"

# Six invented respondents: padding, NA markers, blank tokens, repeated tokens,
# an unknown trust label and a write-in after 'Other (write in):'.
EDGE_ROWS = [
    {"RESPONSEID": 1, "AIACC": "Highly trust", "DEVTYPE": "Student", "AIFRUSTRATION": f"{A};Other (write in):",
     "AITOOLCURRENTLYMOSTLYAI": "Docs;Tests", "AITOOLCURRENTLYPARTIALLYAI": "NA"},
    {"RESPONSEID": 2, "AIACC": " Highly trust ", "DEVTYPE": "Student", "AIFRUSTRATION": f"{A};; {B} ;{A}",
     "AITOOLCURRENTLYMOSTLYAI": "Docs;Docs", "AITOOLCURRENTLYPARTIALLYAI": "Tests"},
    {"RESPONSEID": 3, "AIACC": "Highly trust", "DEVTYPE": "NA", "AIFRUSTRATION": N,
     "AITOOLCURRENTLYMOSTLYAI": "NA", "AITOOLCURRENTLYPARTIALLYAI": " NA "},
    {"RESPONSEID": 4, "AIACC": "Highly distrust", "DEVTYPE": "Retired", "AIFRUSTRATION": ";",
     "AITOOLCURRENTLYMOSTLYAI": "Docs", "AITOOLCURRENTLYPARTIALLYAI": "Docs"},
    {"RESPONSEID": 5, "AIACC": "NA", "DEVTYPE": "Student", "AIFRUSTRATION": f"{B};NA",
     "AITOOLCURRENTLYMOSTLYAI": "Tests", "AITOOLCURRENTLYPARTIALLYAI": " "},
    {"RESPONSEID": 6, "AIACC": "Unsure", "DEVTYPE": "Student", "AIFRUSTRATION": "Other (write in): slow",
     "AITOOLCURRENTLYMOSTLYAI": None, "AITOOLCURRENTLYPARTIALLYAI": "Docs"},
]


def raw_frame(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """An answer table with every raw column; cells not given are null."""
    names = [f.name for f in RAW_SCHEMA.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], RAW_SCHEMA)
