"""Streaming monitors over the chart page log: genre counts, fetch health and delivery delay.

Copies of one fetch share a fetch_id and are counted once.  The stream keeps the seen
fetch_ids in its state store, which is exact in any arrival order.  Bodies are parsed before
copies are removed, so raw text never leaves the task that reads it.  Counts are kept per hour
or day of fetch time without a watermark, so rows that land late still count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartscope.config import MAX_PAGES
from chartscope.functions.text import normalize_tag, remove_quotes
from chartscope.operators.catalog import enrich_with_tags
from chartscope.operators.vocabulary import keep_vocabulary_terms
from chartscope.sources.chart_log import parse_chart_pages
from chartscope.streaming.snapshots import read_all, write_snapshot


def count_hourly_tracks(stream: DataFrame, table_path: str, checkpoint_path: str,
                        max_pages: int = MAX_PAGES, trigger: dict | None = None):
    """Start the stream that counts charted tracks per hour of fetch time over every valid
    fetch of the first pages.

    Every batch appends the counts of its new fetches, so it costs as much as its own rows;
    ``read_hourly_genres`` looks up the tags of all batches at once.
    """
    # A filter on validity would be pushed below the parse and repeat it; failed fetches have no
    # tracks to count.
    fetches = (parse_chart_pages(stream.where(F.col("page") <= max_pages))
               .select("fetch_id", "fetched_at", "valid", "tracks").dropDuplicates(["fetch_id", "valid"]))

    def append(batch: DataFrame, batch_id: int) -> None:
        charted = batch.select(F.date_trunc("hour", "fetched_at").alias("window_start"), F.explode("tracks").alias("t"))
        tracks = charted.groupBy("window_start", F.coalesce(remove_quotes(F.col("t.mbid")), F.lit("")).alias("item_id"),
                                 F.col("t.artist.name").alias("artist"), F.col("t.name").alias("title"))
        write_snapshot(tracks.agg(F.count("*").alias("n")), table_path, batch_id)

    return (fetches.writeStream.foreachBatch(append)
            .option("checkpointLocation", checkpoint_path)
            .trigger(**(trigger or {"availableNow": True})).start())


def read_hourly_genres(spark: SparkSession, table_path: str, catalog: DataFrame, vocab: DataFrame) -> DataFrame:
    """Genre occurrences per hour over all batches (empty before the first).

    ``catalog`` is the tag catalog (item_id, artist, title, tags) as it is now, so tags that were
    looked up after a batch count for its fetches too.
    """
    tracks = read_all(spark, table_path)
    if tracks is None:
        return spark.createDataFrame([], "window_start timestamp, genre string, n bigint")
    tags = enrich_with_tags(tracks, catalog).select("window_start", "n", F.explode("tags").alias("tag"))
    norms = tags.select("window_start", "n", normalize_tag(F.col("tag")).alias("norm"))
    return keep_vocabulary_terms(norms, vocab).groupBy("window_start", "genre").agg(F.sum("n").alias("n"))


def fetch_health(stream: DataFrame) -> DataFrame:
    """Fetches, valid fetches, failures and throttled fetches per hour of fetch time."""
    fetches = (parse_chart_pages(stream).select("fetch_id", "fetched_at", "status", "valid")
               .dropDuplicates(["fetch_id"]))
    hourly = fetches.groupBy(F.date_trunc("hour", "fetched_at").alias("window_start")).agg(
        F.count("*").alias("fetches"),
        F.count(F.when(F.col("valid"), True)).alias("valid"),
        F.count(F.when(F.col("status") == 429, True)).alias("throttled"))
    return hourly.select("window_start", "fetches", "valid",
                         (F.col("fetches") - F.col("valid")).alias("failed"), "throttled")


def late_arrivals(stream: DataFrame, late_after_s: float = 3600.0) -> DataFrame:
    """Per day of fetch time: fetches, fetches landed more than ``late_after_s`` late, and
    the largest delay in seconds."""
    fetches = stream.select("fetch_id", "fetched_at", "landed_at").dropDuplicates(["fetch_id"])
    delay = (F.unix_micros("landed_at") - F.unix_micros("fetched_at")) / 1e6
    return (fetches.select(F.date_trunc("day", "fetched_at").alias("window_start"), delay.alias("delay"))
            .groupBy("window_start")
            .agg(F.count("*").alias("fetches"),
                 F.count(F.when(F.col("delay") > late_after_s, True)).alias("late"),
                 F.max("delay").alias("max_delay_s")))


def run_to_snapshots(aggregate: DataFrame, table_path: str, checkpoint_path: str,
                     trigger: dict | None = None):
    """Start a complete-mode aggregation whose every batch writes the full result table."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        write_snapshot(batch, table_path, batch_id)

    return (aggregate.writeStream.outputMode("complete").foreachBatch(sink)
            .option("checkpointLocation", checkpoint_path)
            .trigger(**(trigger or {"availableNow": True})).start())
