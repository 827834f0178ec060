"""Steps whose memory or time must not outgrow their input."""

from __future__ import annotations

from pyspark.sql import functions as F

from chartscope.operators.models import share_vectors
from chartscope.operators.tags import page_tag_counts


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_tags_meet_by_page_before_they_are_counted(spark):
    rows = [("a", 1, "x"), ("a", 1, "x"), ("a", 1, "X"), ("a", 2, "x"), ("b", 1, "---")]
    counts = page_tag_counts(spark.createDataFrame(rows, "entity string, page int, tag string"))
    assert "Aggregate" not in _plan(counts).split("Exchange")[-1]
    assert {tuple(r) for r in counts.collect()} == {("a", 1, "x", 2), ("a", 1, "X", 1), ("a", 2, "x", 1), ("b", 1, "---", 1)}


def _vectors(spark):
    rows = [("first", "g0", 3), ("last", "g4", 2), ("gaps", "g1", 1), ("gaps", "g3", 3), ("all", "g0", 1), ("all", "g1", 1),
            ("all", "g2", 1), ("all", "g3", 1), ("all", "g4", 4)]
    return share_vectors(spark.createDataFrame(rows, "entity string, genre string, n long"))


def test_share_vectors_fill_gaps_without_searching_every_slot(spark):
    vectors = _vectors(spark)
    assert "element_at" not in vectors._jdf.queryExecution().toString()
    assert {r.entity: list(r.features) for r in vectors.collect()} == {
        "first": [1, 0, 0, 0, 0], "last": [0, 0, 0, 0, 1], "gaps": [0, 0.25, 0, 0.75, 0], "all": [0.125, 0.125, 0.125, 0.125, 0.5]}


def test_share_vectors_are_built_once_for_all_passes(spark):
    assert "Aggregate" not in _plan(_vectors(spark))


def test_page_tag_counts_keeps_its_partitions_small(spark):
    occurrences = spark.range(4000).selectExpr("concat('area ', id % 100) AS entity", "id % 3 AS page", "concat('tag ', id % 7) AS tag")
    parts = page_tag_counts(occurrences).groupBy(F.spark_partition_id().alias("part")).agg(F.sum("n").alias("n")).collect()
    assert sum(r.n for r in parts) == 4000
    assert len(parts) > 4  # of 8: small partitions are not joined into one task
