"""Rank areas by an indicator value and cut them into equal-count buckets.

A global ``row_number()`` with no partition key moves every row into one task.  Instead the
rows are range-partitioned on (value, entity): Spark samples the composite key, so even a
value shared by a third of all areas is split across tasks by entity.  Each partition is
sorted locally, and a row's rank is its position in the partition plus the row count of all
earlier partitions.  Those counts form a table with one row per partition, which is the only
thing that is broadcast.  The positioned rows are written to the shared checkpoint folder
first (a reliable checkpoint), so a lost executor cannot renumber them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartscope.config import BUCKETS
from chartscope.session import materialize

# monotonically_increasing_id() puts the partition index above bit 33 and the record's
# position inside the partition below it.
_POSITION_BITS = 33


def rank_entities(values: DataFrame, value_col: str = "value", key_col: str = "entity",
                  partitions: int | None = None) -> DataFrame:
    """Rank rows by value ascending, ties by key in code-point order; rnk runs 1..n.

    Without ``partitions`` the range exchange uses the session's shuffle partitions and
    adaptive execution may merge adjacent ranges of a small input; merged ranges stay in
    order, so positions and offsets are unaffected.
    """
    order = [F.col(value_col).asc_nulls_last(), F.col(key_col)]
    picked = values.select(key_col, value_col)
    spread = picked.repartitionByRange(partitions, *order) if partitions else picked.repartitionByRange(*order)
    ordered = spread.sortWithinPartitions(*order).withColumn("_id", F.monotonically_increasing_id())
    positioned = materialize(
        ordered.withColumn("_part", F.shiftright("_id", _POSITION_BITS))
        .withColumn("_pos", F.col("_id").bitwiseAND((1 << _POSITION_BITS) - 1))
        .drop("_id"))
    per_part = positioned.groupBy("_part").agg(F.count("*").alias("_rows"))
    # One row per partition: a window over it is tiny and bounded by the partition count.
    offsets = per_part.select(
        "_part",
        (F.sum("_rows").over(Window.orderBy("_part")) - F.col("_rows")).alias("_offset"))
    ranked = positioned.join(F.broadcast(offsets), "_part")
    return ranked.select(key_col, value_col,
                         (F.col("_offset") + F.col("_pos") + 1).alias("rnk"))


def assign_buckets(ranked: DataFrame, k: int = BUCKETS, sizing: str = "floor") -> DataFrame:
    """Cut ranked rows into runs of floor(n/k) (or ceil) rows; the last bucket takes the rest.

    The run size is at least 1, so with fewer than k rows only buckets 1..n exist, and a
    bucket that would be empty does not exist.  This is not ntile(): buckets 1..k-1 hold
    exactly ``size`` rows each.
    """
    n = ranked.select(F.count("*")).scalar()
    if sizing == "floor":
        size = F.greatest(F.floor(n / F.lit(k)), F.lit(1))
    elif sizing == "ceil":
        size = F.greatest(F.ceil(n / F.lit(k)), F.lit(1))
    else:
        raise ValueError(f"sizing must be 'floor' or 'ceil', not {sizing!r}")
    bucket = F.least(F.floor((F.col("rnk") - 1) / size) + 1, F.lit(k)).cast("int")
    return ranked.withColumn("bucket", bucket)


def bucket_entities(values: DataFrame, k: int = BUCKETS, sizing: str = "floor") -> DataFrame:
    """rank_entities followed by assign_buckets: entity, value, rnk, bucket."""
    return assign_buckets(rank_entities(values), k=k, sizing=sizing)


def bucket_ranges(buckets: DataFrame) -> DataFrame:
    """Bounds, width and size of every existing bucket."""
    return (buckets.groupBy("bucket")
            .agg(F.min("value").alias("lo"), F.max("value").alias("hi"),
                 F.count("*").alias("entities"))
            .select("bucket", "lo", "hi", (F.col("hi") - F.col("lo")).alias("width"), "entities"))
