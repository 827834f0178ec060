"""Genre counts per bucket that stay current while charts and lookups keep arriving.

One stream reads both logs.  Each batch stores what it adds to three tables: the newest fetch of
every chart page, in how many chart rows of each bucket a track gained or lost a place, and the
newest tags of every track.  From these follows how the batch changes the counts, without reading
a log again: changed chart rows count with the tags known before, changed tags with all chart rows.
A batch sees only the tables as they were before it, so one that was stopped can be run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartscope.config import MAX_PAGES
from chartscope.functions.text import normalize_tag
from chartscope.operators.charts import latest_valid_fetches
from chartscope.operators.ranking import bucket_ranges
from chartscope.operators.vocabulary import keep_vocabulary_terms
from chartscope.plans.profile import PROFILE_COLUMNS
from chartscope.sources.lookup_log import request_key_columns
from chartscope.streaming.snapshots import read_all, write_addition
from chartscope.streaming.upserts import ITEM_KEY, item_tag_batch

PAGE = ["entity", "page", "bucket"]
TRACK = ["track"]


def _newest(versions: DataFrame, key: list[str]) -> DataFrame:
    """The version with the highest ``order`` per key."""
    return (versions.groupBy(*key).agg(F.max_by(F.struct("order", "value"), "order").alias("w"))
            .select(*key, "w.order", "w.value"))


def _changes(added: DataFrame, before: DataFrame | None, key: list[str]) -> DataFrame:
    """The values that ``added`` brings (sign 1) and those which they replace (sign -1).

    ``added`` has one version per key; one that is older than a version in ``before``, or the
    same, changes nothing.
    """
    if before is None:
        return added.select(*key, F.lit(1).alias("sign"), "value")
    known = _newest(before.join(added.select(*key), key, "left_semi"), key)
    newer = (added.join(known.select(*key, F.col("order").alias("old_order"), F.col("value").alias("old")), key, "left")
             .where(F.col("old_order").isNull() | (F.col("order") > F.col("old_order"))))
    signed = F.array(F.struct(F.lit(1).alias("sign"), "value"), F.struct(F.lit(-1).alias("sign"), F.col("old").alias("value")))
    return newer.select(*key, F.inline(signed)).where(F.col("value").isNotNull())


def _sum_rows(rows: DataFrame) -> DataFrame:
    return rows.groupBy("track", "bucket").agg(F.sum("rows").alias("rows")).where("rows != 0")


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("bucket", "genre").agg(F.sum("n").alias("n")).where("n != 0")


def _genre_counts(rows: DataFrame, tags: DataFrame, vocab: DataFrame) -> DataFrame:
    """Genre occurrences of chart rows (track, bucket, rows) with tags (track, sign, value)."""
    tagged = rows.join(tags, "track").select("bucket", (F.col("rows") * F.col("sign")).alias("n"), F.explode("value").alias("tag"))
    norms = tagged.select("bucket", "n", normalize_tag(F.col("tag")).alias("norm"))
    return _sum_counts(keep_vocabulary_terms(norms, vocab))


def update_live_profile(pages: DataFrame, lookups: DataFrame, buckets: DataFrame, vocab: DataFrame, folder: str,
                        max_pages: int = MAX_PAGES) -> None:
    """Bring the counts in ``folder`` up to date with all that has arrived since the last call.

    ``pages`` and ``lookups`` are streams of the two logs; ``buckets`` (entity, bucket) and ``vocab``
    are tables that must stay the same.  Copies, late rows and the cut into batches make no
    difference, and a call that was stopped is made good by the next one.
    """
    logs = (pages.where(F.col("page") <= max_pages).withColumn("log", F.lit("pages"))
            .unionByName(lookups.withColumn("log", F.lit("lookups")), allowMissingColumns=True))

    def update(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession

        def add(rows: DataFrame, name: str, merge) -> DataFrame:
            write_addition(rows, f"{folder}/{name}", batch_id, merge)
            return spark.read.schema(rows.schema).parquet(f"{folder}/{name}/batch={batch_id}")

        def before(name: str, batch_id: int = batch_id) -> DataFrame | None:
            return read_all(spark, f"{folder}/{name}", batch_id) if batch_id else None

        tracks = F.transform("tracks", lambda t: F.struct(*request_key_columns(t["mbid"], t["artist"]["name"], t["name"])))
        fetches = (latest_valid_fetches(batch.where("log = 'pages'")).join(buckets.select("entity", "bucket"), "entity")
                   .select(*PAGE, F.struct("fetched_at", "fetch_id").alias("order"), tracks.alias("value")))
        new_pages = add(fetches, "pages", lambda versions: _newest(versions, PAGE))
        charted = _changes(new_pages, before("pages"), PAGE).select(
            F.explode("value").alias("track"), "bucket", F.col("sign").cast("long").alias("rows"))
        new_rows = add(_sum_rows(charted), "rows", _sum_rows)

        tagged = item_tag_batch(batch.where("log = 'lookups'")).where(F.col("order").isNotNull()).select(
            F.struct(*ITEM_KEY).alias("track"), "order", F.col("tags").alias("value"))
        new_tags = add(tagged, "tags", lambda versions: _newest(versions, TRACK))
        old_tags = before("tags")
        all_rows = new_rows if batch_id == 0 else _sum_rows(before("rows", batch_id + 1))
        counts = _genre_counts(all_rows, _changes(new_tags, old_tags, TRACK), vocab)
        if old_tags is not None:
            known = _newest(old_tags.join(new_rows.select("track"), "track", "left_semi"), TRACK)
            counts = counts.unionByName(_genre_counts(new_rows, known.withColumn("sign", F.lit(1)), vocab))
        add(_sum_counts(counts), "counts", _sum_counts)

    (logs.writeStream.foreachBatch(update).option("checkpointLocation", f"{folder}/checkpoint")
     .trigger(availableNow=True).start().awaitTermination())


def read_live_profile(spark: SparkSession, folder: str, buckets: DataFrame) -> DataFrame:
    """The genre profile as of the last update; a bucket without genres has one row without a genre.

    ``buckets`` (entity, value, bucket) gives the bounds.
    """
    counts = read_all(spark, f"{folder}/counts")
    if counts is None:
        counts = spark.createDataFrame([], "bucket int, genre string, n long")
    return bucket_ranges(buckets).join(_sum_counts(counts), "bucket", "left").select(*PROFILE_COLUMNS)
