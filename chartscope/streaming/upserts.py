"""Streams that keep the current chart page per area page and the current tag list per
request key up to date as the logs grow.

Each micro-batch is reduced to one candidate per key, which is appended to the table; readers
merge the candidates by the same rule that picks the winner in batch (latest fetched_at, ties
to the larger id).  The rule is a maximum, so late rows and re-delivered copies give the same
table in any arrival order.  A batch costs as much as its own rows, however large the table
has grown, and the stream itself keeps no state.  After some batches the candidates are merged
into one per key, so that reading doesn't grow with the number of batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartscope.sources.chart_log import page_key_entity, parse_chart_pages
from chartscope.sources.lookup_log import parse_track_lookups, request_key_columns, tags_or_placeholder
from chartscope.streaming.snapshots import read_all, write_addition, write_snapshot

PAGE_KEY = ["entity", "page"]
ITEM_KEY = ["item_id", "artist", "title"]


def _current_pages(candidates: DataFrame) -> DataFrame:
    order = F.struct("fetched_at", "fetch_id")
    return (candidates.groupBy(*PAGE_KEY)
            .agg(F.max_by(F.struct("fetch_id", "fetched_at", "tracks"), order).alias("w"))
            .select(*PAGE_KEY, "w.fetch_id", "w.fetched_at", "w.tracks"))


def parsed_fetches(pages: DataFrame) -> DataFrame:
    """What the table and the quarantine keep of every fetch; tracks is their number, null unless valid."""
    return parse_chart_pages(pages, reasons=True).select(
        "fetch_id", "entity", "page", "status", "fetched_at", "reason",
        F.when(F.col("valid"), F.size("tracks")).cast("int").alias("tracks"))


def chart_page_batch(fetches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Current valid fetch per page key within one parsed batch, and the batch's failed fetches."""
    valid = fetches.where(F.col("tracks").isNotNull()).select(
        page_key_entity(F.col("entity")).alias("entity"), "page", "fetch_id", "fetched_at", "tracks")
    failed = (fetches.where(F.col("tracks").isNull())
              .select("fetch_id", "entity", "page", "status", "fetched_at", "reason")
              .dropDuplicates(["fetch_id"]))
    return _current_pages(valid), failed


def upsert_chart_pages(stream: DataFrame, table_path: str, quarantine_path: str,
                       checkpoint_path: str, trigger: dict | None = None, merge_every: int = 20):
    """Start the stream that upserts the current valid fetch per (entity, page)."""

    def append(batch: DataFrame, batch_id: int) -> None:
        # Both tables come from one parse; without its body, a fetch takes few bytes.
        fetches = parsed_fetches(batch).persist()
        current, failed = chart_page_batch(fetches)
        write_addition(current, table_path, batch_id, _current_pages, merge_every)
        write_snapshot(failed, quarantine_path, batch_id)
        fetches.unpersist()

    return (stream.writeStream.foreachBatch(append)
            .option("checkpointLocation", checkpoint_path)
            .trigger(**(trigger or {"availableNow": True})).start())


def read_chart_page_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame | None:
    """All failed fetches seen by the stream, once per fetch_id."""
    failed = read_all(spark, quarantine_path)
    return None if failed is None else failed.dropDuplicates(["fetch_id"])


CHART_PAGE_TABLE_SCHEMA = "entity string, page int, fetch_id bigint, fetched_at timestamp, tracks int"
ITEM_TAG_TABLE_SCHEMA = "item_id string, artist string, title string, tags array<string>, lookup_id bigint"


def read_chart_page_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The current chart page table (empty before the first batch)."""
    candidates = read_all(spark, table_path)
    if candidates is None:
        return spark.createDataFrame([], CHART_PAGE_TABLE_SCHEMA)
    return _current_pages(candidates)


def _current_items(candidates: DataFrame) -> DataFrame:
    return (candidates.groupBy(*ITEM_KEY)
            .agg(F.max_by(F.struct("lookup_id", "tags", "fetched_at"), F.col("order")).alias("w"))
            .select(*ITEM_KEY, "w.lookup_id", "w.tags", "w.fetched_at",
                    F.when(F.col("w").isNotNull(), F.struct("w.fetched_at", "w.lookup_id")).alias("order")))


def item_tag_batch(lookups: DataFrame) -> DataFrame:
    """One candidate per request key within one batch; keys without a usable response
    keep a null candidate so that they still appear."""
    parsed = parse_track_lookups(lookups)
    keyed = parsed.select(*request_key_columns(F.col("mbid"), F.col("artist"), F.col("title")),
                          "lookup_id", "tags", "fetched_at",
                          F.when(F.col("usable"), F.struct("fetched_at", "lookup_id")).alias("order"))
    return _current_items(keyed)


def upsert_item_tags(stream: DataFrame, table_path: str, checkpoint_path: str,
                     trigger: dict | None = None, merge_every: int = 20):
    """Start the stream that upserts the current tag list per request key."""

    def append(batch: DataFrame, batch_id: int) -> None:
        write_addition(item_tag_batch(batch), table_path, batch_id, _current_items, merge_every)

    return (stream.writeStream.foreachBatch(append)
            .option("checkpointLocation", checkpoint_path)
            .trigger(**(trigger or {"availableNow": True})).start())


def read_item_tag_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The current tag catalog (empty before the first batch)."""
    candidates = read_all(spark, table_path)
    if candidates is None:
        return spark.createDataFrame([], ITEM_TAG_TABLE_SCHEMA)
    return _current_items(candidates).select(*ITEM_KEY, tags_or_placeholder(F.col("tags")).alias("tags"), "lookup_id")
