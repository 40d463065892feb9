"""CSV exports keep quotes, line breaks, commas, U+2019 and nulls through a round trip."""

import csv
import glob
import io
import tempfile

from pyspark.sql import types as T

from tallyframe.sources.sinks import export_csv, read_csv_text

SCHEMA = T.StructType([
    T.StructField("label", T.StringType()),
    T.StructField("flag", T.BooleanType()),
    T.StructField("share", T.DecimalType(5, 4)),
    T.StructField("ratio", T.DoubleType()),
    T.StructField("rank", T.IntegerType()),
])


def test_round_trip(spark):
    # Made-up labels that exercise CSV quoting.
    rows = [
        ("AI solutions that are almost right, but not quite", True, 0.2, 0.2, 1),
        ('Other (write in): said "no"\nthen left', False, 1.0, 0.0128, None),
        ("I don’t use AI tools regularly", None, 0.0, 1.0, 3),
        ("  padded  ", True, 0.5, 0.5, 2),
    ]
    from decimal import Decimal

    df = spark.createDataFrame([(a, b, Decimal(str(c)), d, e) for a, b, c, d, e in rows], SCHEMA)
    path = tempfile.mkdtemp(prefix="run-export-") + "/out"
    export_csv(df, path)
    files = glob.glob(f"{path}/*.csv")
    assert len(files) == 1
    text = open(files[0], encoding="utf-8").read()
    assert text.splitlines()[0] == "LABEL,FLAG,SHARE,RATIO,RANK"
    parsed = list(csv.reader(io.StringIO(text)))[1:]
    assert sorted(parsed) == sorted([
        ["AI solutions that are almost right, but not quite", "TRUE", "0.2000", "0.2", "1"],
        ['Other (write in): said "no"\nthen left', "FALSE", "1.0000", "0.0128", ""],
        ["I don’t use AI tools regularly", "", "0.0000", "1.0", "3"],
        ["  padded  ", "TRUE", "0.5000", "0.5", "2"],
    ])
    back = read_csv_text(spark, path).collect()
    assert sorted((r.LABEL, r.RANK) for r in back) == sorted(
        [(r[0], None if r[4] is None else str(r[4])) for r in rows]
    )
