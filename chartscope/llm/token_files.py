"""Token ids as flat binary files with document offsets, written and read by Spark tasks.

A folder holds, for each part, ``NAME.ids`` (unsigned little-endian integers, 16 bits wide if
the vocabulary allows, else 32), ``NAME.offsets`` (64-bit: where each document starts in the
part, and the end) and ``NAME.docs`` (64-bit document ids).  Documents ascend by id over the
parts.  The manifest has one row per part; the prefix sums of its token counts are the bases
that turn offsets inside a part into positions in the whole corpus.
"""

from __future__ import annotations

import uuid
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartscope.llm.corpus import read_table, ship_package, stored, tokenizer_file
from chartscope.llm.pieces import PieceMemory
from chartscope.session import new_output_dir

MANIFEST = "part int, name string, width int, n_docs long, n_tokens long"
NO_ID = np.iinfo(np.int64).min  # stands for a missing document id in a part's files


class LibraryEncoder:
    """Ids of a byte-level tokenizer file as packed integers, through a memory of pieces."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        vocabulary = self.tokenizer.get_vocab()
        self.width = 2 if max(vocabulary.values()) < 1 << 16 else 4
        self.code = "H" if self.width == 2 else "I"
        self.n_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        # In these vocabularies each character of a token stands for one byte.
        self.n_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        # Room for the words of many texts, as most of the time goes into encoding forgotten ones again.
        self.ids = PieceMemory(self._encode, limit=700_000).ids

    def _encode(self, parts: list[str]) -> list[bytes]:
        """Pieces between blank and visible characters are encoded many at a time."""
        out: list[bytes] = [b""] * len(parts)
        joins = [part[0] in " \n" and not part[-1].isspace() for part in parts]
        alone = [i for i, join in enumerate(joins) if not join]
        for i, x in zip(alone, self._library([parts[i] for i in alone])):
            out[i] = array(self.code, x).tobytes()
        joined = [i for i, join in enumerate(joins) if join]
        runs = [joined[at:at + 500] for at in range(0, len(joined), 500)]
        for run, ids in zip(runs, self._library(["".join(parts[i] for i in run) for run in runs])):
            packed = array(self.code, ids).tobytes()
            sizes = [len(parts[i].encode("utf-8", "replace")) for i in run]
            ends = np.searchsorted(np.cumsum(self.n_bytes[ids]), np.cumsum(sizes)) + 1
            ends = (ends * self.width).tolist()
            for i, start, stop in zip(run, [0, *ends], ends):
                out[i] = packed[start:stop]
        return out

    def _library(self, texts: list[str]) -> list[list[int]]:
        return [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


@lru_cache(maxsize=2)
def _encoder(name: str) -> LibraryEncoder:
    return LibraryEncoder(SparkFiles.get(name))


def _filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder given as a URI or as a plain path."""
    if "://" not in folder and not folder.startswith("file:"):
        return fs.LocalFileSystem(), folder
    if folder.startswith("file:"):
        return fs.LocalFileSystem(), "/" + folder.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(folder)


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int) -> DataFrame:
    """Encode ``docs`` (doc_id, text) into ``folder`` and return the stored manifest.

    Every document ends with ``end_id``; a missing text is an empty one.  Rows that repeat an
    id follow each other, ordered by text; rows without an id come first.  A task writes under
    a name of its own, which only the manifest makes known, so the files of a task that was
    repeated or lost are never read.
    """
    ship_package(docs.sparkSession)
    docs.sparkSession.sparkContext.addFile(tokenizer_path)
    tokenizer = tokenizer_path.rsplit("/", 1)[-1]
    folder = _qualified(docs.sparkSession, folder)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(tokenizer)
        end = array(encoder.code, [end_id]).tobytes()
        part = TaskContext.get().partitionId()
        name = f"part-{part:06d}-{uuid.uuid4().hex}"
        filesystem, root = _filesystem(folder)
        filesystem.create_dir(root, recursive=True)
        offsets, ids = array("q", [0]), array("q")
        with filesystem.open_output_stream(f"{root}/{name}.ids") as out:
            for batch in batches:
                for doc_id, row in zip(batch["doc_id"].tolist(), encoder.ids(batch["text"].tolist())):
                    out.write(row + end)
                    offsets.append(offsets[-1] + len(row) // encoder.width + 1)
                    ids.append(doc_id)
        for suffix, values in (("offsets", offsets), ("docs", ids)):
            with filesystem.open_output_stream(f"{root}/{name}.{suffix}") as out:
                out.write(values.tobytes())
        yield pd.DataFrame({"part": [part], "name": [name], "width": [encoder.width],
                            "n_docs": [len(ids)], "n_tokens": [offsets[-1]]})

    rows = (docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"),
                        F.coalesce("text", F.lit("")).alias("text"))
            .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    return stored(rows.mapInPandas(write, MANIFEST), "token-manifest")


def _qualified(spark: SparkSession, folder: str) -> str:
    """``folder`` with its file system; a plain path lies on the cluster's default one, as in Spark."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toString()


def _integers(filesystem: fs.FileSystem, path: str, dtype: str, start: int = 0, stop: int | None = None) -> np.ndarray:
    """The integers [start, stop) of one file, memory-mapped if the folder is mounted."""
    if isinstance(filesystem, fs.LocalFileSystem):
        return np.memmap(path, dtype, "r")[start:stop] if filesystem.get_file_info(path).size else np.zeros(0, dtype)
    width = np.dtype(dtype).itemsize
    with filesystem.open_input_file(path) as source:
        return np.frombuffer(source.read_at(((source.size() // width if stop is None else stop) - start) * width, start * width), dtype)


def read_token_files(manifest: DataFrame, folder: str) -> DataFrame:
    """Per document of the files: doc_id, start (ids of all documents before it), n_tokens and
    ids_crc32 (of its ids as little-endian unsigned 32-bit integers)."""

    folder = _qualified(manifest.sparkSession, folder)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, root = _filesystem(folder)
        for part in (row for batch in batches for row in batch.itertuples()):
            offsets = _integers(filesystem, f"{root}/{part.name}.offsets", "<i8")
            docs = _integers(filesystem, f"{root}/{part.name}.docs", "<i8")
            for at in range(0, len(docs), 10_000):
                cuts = offsets[at:at + 10_001].tolist()
                ids = _integers(filesystem, f"{root}/{part.name}.ids", f"<u{part.width}", cuts[0], cuts[-1])
                yield pd.DataFrame({
                    "doc_id": docs[at:at + 10_000],
                    "start": part.base + np.array(cuts[:-1], np.int64),
                    "n_tokens": np.diff(cuts),
                    "ids_crc32": [zlib.crc32(ids[a - cuts[0]:b - cuts[0]].astype("<u4")) for a, b in zip(cuts, cuts[1:])]})

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = manifest.withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
    width = max(1, int(manifest.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    rows = parts.repartition(width).mapInPandas(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long")
    return rows.withColumn("doc_id", F.nullif("doc_id", F.lit(int(NO_ID))))


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document into token files and list the documents as read back from them."""
    folder = new_output_dir(spark, "token-files")
    manifest = write_token_files(read_table(spark, data_dir, "documents"), folder,
                                 tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return read_token_files(manifest, folder)
