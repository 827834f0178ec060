"""Shared helpers of the corpus operators: table access, stored intermediates and samples."""

from __future__ import annotations

import os
import tempfile
import zipfile
from collections.abc import Iterator
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartscope.session import new_output_dir

SLICE_CHARS = 2_000_000
_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers, once per Spark application."""
    app = spark.sparkContext.applicationId
    if app in _shipped:
        return
    package = Path(__file__).resolve().parents[1]
    archive = Path(tempfile.mkdtemp(prefix="package-")) / f"{package.name}.zip"
    with zipfile.ZipFile(archive, "w") as out:
        for source in sorted(package.rglob("*.py")):
            out.write(source, source.relative_to(package.parent))
    spark.sparkContext.addPyFile(str(archive))
    _shipped.add(app)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder and return the stored copy.

    Later steps, and tasks repeated after a lost executor, read the columns they need
    instead of running the plan again.
    """
    path = new_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def id_remainder(doc_id: Column, divisor: int) -> Column:
    """crc32 of the id's decimal text modulo ``divisor``: a stable split into folds."""
    return F.crc32(doc_id.cast("string").cast("binary")) % divisor


def sample_per_group(df: DataFrame, group: str, key: str, per_group: int) -> DataFrame:
    """About ``per_group`` rows of every value of ``group``, chosen by a hash of ``key``.

    ``group`` has few values, such as languages or labels.  One count of each gives the share
    to take, so the sample is bounded whatever the size of ``df``, rows are picked where they
    are read, and the same ones are taken every time.
    """
    counts = df.where(F.col(group).isNotNull()).groupBy(group).count().collect()
    if not counts:
        return df.limit(0)
    shares = F.create_map(*(F.lit(x) for row in counts for x in (row[group], per_group / row["count"])))
    draw = F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1_000_000)) / 1e6
    return df.where(draw < shares[F.col(group)])


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to the TOKENIZER_DIR variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def slices(texts: list[str], limit: int = SLICE_CHARS) -> Iterator[tuple[int, int]]:
    """Cut a batch into runs [start, stop) of about ``limit`` characters, to bound memory."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= limit:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)
