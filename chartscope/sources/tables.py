"""Explicit schemas of the raw input tables and a reader that applies them.

Reading with a declared schema skips inference, fails fast on a changed layout and lets the
Parquet scan prune every column that a job does not use.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LINE_SCHEMA = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

CHART_PAGES_SCHEMA = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("entity", T.StringType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

TRACK_LOOKUPS_SCHEMA = T.StructType([
    T.StructField("lookup_id", T.LongType()),
    T.StructField("mbid", T.StringType()),
    T.StructField("artist", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

TABLE_SCHEMAS = {
    "genre_lines": LINE_SCHEMA,
    "index_lines": LINE_SCHEMA,
    "panel_lines": LINE_SCHEMA,
    "chart_pages": CHART_PAGES_SCHEMA,
    "track_lookups": TRACK_LOOKUPS_SCHEMA,
}

# Compressed bytes of a log that a stream takes into one micro-batch.
STREAM_BATCH_BYTES = 256 << 20


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table of ``data_dir`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 max_bytes_per_trigger: int = STREAM_BATCH_BYTES) -> DataFrame:
    """Read one raw table as a stream of its files, oldest file first.

    The table is either a folder ``<name>.parquet/`` of part files, to which new files are
    added, or a single file ``<name>.parquet`` inside ``data_dir``.  A micro-batch takes files
    of up to ``max_bytes_per_trigger`` together, and at least one: its fixed cost (state, joins
    with static tables) then follows the size of a log, not the number of its files.
    """
    reader = (spark.readStream.schema(TABLE_SCHEMAS[name])
              .option("maxBytesPerTrigger", max_bytes_per_trigger))
    folder = table_path(data_dir, name)
    if "://" not in folder and Path(folder).is_dir():
        return reader.parquet(folder)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir.rstrip("/"))
