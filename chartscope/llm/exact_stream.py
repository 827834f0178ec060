"""Exact deduplication as a stateful stream.

Fingerprints of the documents arrive as a stream of files.  For each digest a disk-backed state
without expiry keeps the number of copies, the largest document id and where that document's
content lies.  New documents may arrive in later runs; the state goes on from its checkpoint.
Where a digest repeats, the full contents are compared as well, so equal digests alone never make a
document go.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartscope.llm.corpus import read_table, stored
from chartscope.session import new_output_dir

# State on disk instead of in memory; a task closes its store, and frees the local copy, as soon
# as the state is in the checkpoint.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}
FINGERPRINTS = "digest binary, doc_id long, file string, row long"


def normalised(text: Column) -> Column:
    """Lower-case A to Z only; a missing text is an empty one."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def fingerprints(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (a Parquet table with doc_id and text): the digest of its text, its
    id, and its file and row as the locator of the content."""
    return docs.select(
        F.unhex(F.sha2(normalised(F.col("text")), 256)).alias("digest"),
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))


def update_groups(spark: SparkSession, landing: str, state: str, groups: str) -> None:
    """Fold all new files of ``landing`` into the keyed state and append the changed groups.

    ``state`` is the stream's checkpoint.  A batch that is repeated after a failure writes its
    folder again; since a group only grows, its largest row is its latest.
    """
    before = {name: spark.conf.get(name) for name in STATE_SETTINGS}
    for name, value in STATE_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        seen = (spark.readStream.schema(FINGERPRINTS).parquet(landing).groupBy("digest")
                .agg(F.count("*").alias("group_size"), F.max(F.struct("doc_id", "file", "row")).alias("keeper")))
        (seen.writeStream.outputMode("update").option("checkpointLocation", state)
         .trigger(availableNow=True)
         .foreachBatch(lambda changed, batch: changed.write.mode("overwrite").parquet(f"{groups}/batch={batch}"))
         .start().awaitTermination())
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def differing_contents(docs: DataFrame, repeated: DataFrame) -> DataFrame:
    """Those of the ``repeated`` digests that stand for more than one content, by the full texts.

    Texts of other digests stay where they are; copies collapse before they are compared.
    """
    content = normalised(F.col("text"))
    hits = docs.select(F.unhex(F.sha2(content, 256)).alias("digest"), content.alias("content")).join(repeated, "digest", "left_semi")
    return (hits.groupBy("digest", "content").count().groupBy("digest")
            .agg(F.count("*").alias("contents")).where("contents > 1"))


def deduplicate(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: digest, doc_id, file, row, keep_id, group_size and kept.

    Of equal texts the row with the largest id is kept; of rows that repeat that id, the last
    in the files.  Rows without an id go first.
    """
    spark = docs.sparkSession
    folder = new_output_dir(spark, "exact-dedup")
    fingerprints(docs).write.parquet(f"{folder}/landing")
    update_groups(spark, f"{folder}/landing", f"{folder}/state", f"{folder}/groups")
    changes = spark.read.schema(
        "digest binary, group_size long, keeper struct<doc_id: long, file: string, row: long>"
    ).option("recursiveFileLookup", True).parquet(f"{folder}/groups")
    # Stored, so that the join below can split the rows of a text with very many copies.
    latest = stored(changes.groupBy("digest").agg(F.max("group_size").alias("group_size"), F.max("keeper").alias("keeper")),
                    "exact-groups")
    clash = differing_contents(docs, latest.where("group_size > 1").select("digest")).first()
    if clash:
        raise ValueError(f"different texts share the digest {clash['digest'].hex()}")
    rows = spark.read.schema(FINGERPRINTS).parquet(f"{folder}/landing")
    return rows.join(latest, "digest").select(
        "digest", "doc_id", "file", "row", F.col("keeper.doc_id").alias("keep_id"), "group_size",
        ((F.col("keeper.file") == F.col("file")) & (F.col("keeper.row") == F.col("row"))).alias("kept"))


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the copy that stays and the number of equal texts."""
    found = deduplicate(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
