"""A table kept as one folder per committed micro-batch.

``foreachBatch`` writes the result of micro-batch N to ``path/batch=N``.  A replayed batch has
the same input, so a committed folder is kept and an unfinished one is written again.  Where
every batch holds the whole table, readers take the highest batch; where it holds only what
the batch adds, they merge all of them.  From time to time such a table is merged into one
snapshot beside it, so that a reader needs only that and the batches after it.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _newest(spark: SparkSession, path: str, before: int | None = None) -> tuple[int, DataFrame] | None:
    """The number and the rows of the newest snapshot, or None.

    Batch numbers come from the folder names, so an empty snapshot still counts.
    """
    try:
        snapshots = spark.read.parquet(path)
    except AnalysisException:
        return None
    batches = {int(m.group(1)) for f in snapshots.inputFiles()
               if (m := re.search(r"/batch=([0-9]+)/", f)) and (before is None or int(m.group(1)) < before)}
    if not batches:
        return None
    return max(batches), snapshots.where(F.col("batch") == max(batches)).drop("batch")


def read_latest(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """The newest snapshot under ``path``, of a batch earlier than ``before`` if given, or None."""
    newest = _newest(spark, path, before)
    return newest and newest[1]


def _committed(spark: SparkSession, folder: str) -> bool:
    """True when a write to ``folder`` finished (its _SUCCESS marker exists)."""
    try:
        spark.read.text(f"{folder}/_SUCCESS")
    except AnalysisException:
        return False
    return True


def write_snapshot(df: DataFrame, path: str, batch_id: int) -> None:
    """Write the snapshot of micro-batch ``batch_id``.

    A replayed batch computes the same snapshot, so a committed one is kept as it is; only
    an unfinished attempt of this same batch is replaced.
    """
    folder = f"{path}/batch={batch_id}"
    if _committed(df.sparkSession, folder):
        return
    df.write.mode("overwrite").parquet(folder)


def read_all(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """The rows of all batches, for tables whose batches hold only what they add, or None.

    Those up to the last merge come from the merged snapshot.  With ``before``, only the batches
    earlier than that one are read.
    """
    try:
        added = spark.read.parquet(path)
    except AnalysisException:
        return None
    if before is not None:
        added = added.where(F.col("batch") < before)
    merged = _newest(spark, f"{path}-merged", before)
    if merged is None:
        return added.drop("batch")
    return added.where(F.col("batch") > merged[0]).drop("batch").unionByName(merged[1])


def write_addition(df: DataFrame, path: str, batch_id: int, merge: Callable[[DataFrame], DataFrame], every: int = 20) -> None:
    """Write what micro-batch ``batch_id`` adds; ``merge`` all rows so far after each ``every`` batches."""
    write_snapshot(df, path, batch_id)
    if batch_id % every == every - 1 and not _committed(df.sparkSession, f"{path}-merged/batch={batch_id}"):
        write_snapshot(merge(read_all(df.sparkSession, path)), f"{path}-merged", batch_id)
