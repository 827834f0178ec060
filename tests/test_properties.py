"""Properties that hold whatever the data layout: partitioning does not change results, and
the CSV splitter agrees with Python's csv module on well-formed lines."""

from __future__ import annotations

import csv
import io
import random

from pyspark.sql import functions as F

from chartscope.functions.text import csv_fields
from chartscope.plans import jobs


def test_profile_does_not_depend_on_partitioning(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    results = []
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for partitions in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            rows = jobs.wide_tier_comparison(spark, data_dir).collect()
            results.append(sorted(tuple(r) for r in rows))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def test_csv_fields_match_python_csv(spark):
    rng = random.Random(7)
    alphabet = ['a', 'b', ' ', ',', '"', 'é', '.', '1', '-']
    lines, expected = [], []
    for _ in range(400):
        fields = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 6)))
                  for _ in range(rng.randint(1, 6))]
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
        line = buffer.getvalue()
        lines.append(line)
        expected.append(next(csv.reader([line])))
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, line string")
    got = {r.i: list(r.f) for r in df.select("i", csv_fields(F.col("line")).alias("f")).collect()}
    for i, fields in enumerate(expected):
        assert got[i] == fields, lines[i]
