"""Byte-level BPE encoding and decoding with numpy.

Pieces of similar length share one padded matrix of token ids.  In every round each row
merges its leftmost pair of minimum rank; pairs are found in a hash table and rows close the
gap that a merge leaves.  Rows without a known pair leave the matrix.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartscope.llm.corpus import read_table, ship_package, slices, tokenizer_file
from chartscope.llm.hashindex import HashIndex
from chartscope.llm.pieces import PieceMemory

# The split pattern published with the rank files.
SPLIT = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
NONE = np.iinfo(np.int32).max
LONG = 1024  # bytes; longer pieces are merged with a heap, in n log n steps


class BytePairCoder:
    """Encodes and decodes by a rank file: one base64 token and its rank per line."""

    def __init__(self, rank_lines: bytes):
        ranks = {base64.b64decode(token): int(rank)
                 for token, rank in map(bytes.split, rank_lines.splitlines()) if token}
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        left, right, merged = [], [], []
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                a, b = ranks.get(token[:cut]), ranks.get(token[cut:])
                if a is not None and b is not None:
                    left.append(a), right.append(b), merged.append(rank)
        self.pairs = HashIndex(self._key(np.array(left), np.array(right)), np.array(merged), NONE)
        self.memory = PieceMemory(self._encode_parts)

    @staticmethod
    def _key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left.astype(np.uint64) << np.uint64(32)) | right.astype(np.uint64)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        return self.memory.ids(texts)

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))

    def _encode_parts(self, parts: list[str]) -> list[bytes]:
        cut = [SPLIT.findall(part) for part in parts]
        pieces = list({piece for row in cut for piece in row})
        known = dict(zip(pieces, self.merge([piece.encode("utf-8", "replace") for piece in pieces])))
        return [b"".join(map(known.__getitem__, row)) for row in cut]

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """Merge every piece on its own, in one padded matrix per length class."""
        out: list[bytes] = [b""] * len(pieces)
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        classes = np.ceil(np.log2(np.maximum(sizes, 1)) * 2).astype(int)  # two per doubling
        for c in np.unique(classes):
            rows = np.flatnonzero(classes == c)
            if sizes[rows].max() > LONG:
                for r in rows:
                    out[r] = self._merge_long(pieces[r])
                continue
            step = max(1, 2_000_000 // int(sizes[rows].max()))
            for at in range(0, len(rows), step):
                self._merge_matrix(pieces, sizes, rows[at:at + step], out)
        return out

    def _merge_matrix(self, pieces: list[bytes], sizes: np.ndarray, rows: np.ndarray,
                      out: list[bytes]) -> None:
        width = int(sizes[rows].max())
        size = sizes[rows].copy()
        inside = np.arange(width) < size[:, None]
        ids = np.zeros((len(rows), width + 1), np.int32)
        flat = np.frombuffer(b"".join(pieces[r] for r in rows), np.uint8)
        ids[:, :width][inside] = self.of_byte[flat]
        rank = np.full((len(rows), width), NONE, np.int32)
        pair = inside[:, 1:]
        rank[:, :-1][pair] = self.pairs[self._key(ids[:, :width - 1][pair], ids[:, 1:width][pair])]
        while len(rows):
            best = rank.argmin(axis=1)
            every = np.arange(len(rows))
            merged = rank[every, best]
            done = merged == NONE
            if done.any():
                for r, n, row in zip(rows[done], size[done], ids[done]):
                    out[r] = row[:n].astype("<u4").tobytes()
                keep = ~done
                rows, size, ids, rank = rows[keep], size[keep], ids[keep], rank[keep]
                best, merged = best[keep], merged[keep]
                if not len(rows):
                    return
                width = int(size.max())
                ids, rank, every = ids[:, :width + 1], rank[:, :width], np.arange(len(rows))
            # Close the gap to the right of the merged pair.
            columns = np.arange(width)
            source = columns + (columns > best[:, None])
            ids[:, :width] = np.take_along_axis(ids, source, 1)
            ids[every, best] = merged
            size -= 1
            source = np.minimum(columns + (columns >= best[:, None]), width - 1)
            rank = np.take_along_axis(rank, source, 1)
            rank[:, -1] = NONE
            rank[every, best] = NONE
            has = np.flatnonzero(best + 1 < size)
            rank[has, best[has]] = self.pairs[self._key(merged[has], ids[has, best[has] + 1])]
            has = np.flatnonzero(best > 0)
            rank[has, best[has] - 1] = self.pairs[self._key(ids[has, best[has] - 1], merged[has])]

    def _merge_long(self, piece: bytes) -> bytes:
        """The same merges for one very long piece: a heap of pairs by rank, then position."""
        ids = self.of_byte[np.frombuffer(piece, np.uint8)].tolist()
        n = len(ids)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        first = self.pairs[self._key(np.array(ids[:-1]), np.array(ids[1:]))]
        heap = [(int(r), i, ids[i], ids[i + 1]) for i, r in enumerate(first) if r != NONE]
        heapq.heapify(heap)

        def offer(i: int, j: int) -> None:
            r = int(self.pairs[self._key(np.array([ids[i]]), np.array([ids[j]]))][0])
            if r != NONE:
                heapq.heappush(heap, (r, i, ids[i], ids[j]))

        while heap:
            r, i, a, b = heapq.heappop(heap)
            j = after[i] if ids[i] == a else n
            if j >= n or ids[j] != b:
                continue
            ids[i], ids[j] = r, -1
            after[i] = after[j]
            if after[j] < n:
                before[after[j]] = i
                offer(i, after[i])
            if before[i] >= 0:
                offer(before[i], i)
        return np.array([x for x in ids if x >= 0], "<u4").tobytes()


@lru_cache(maxsize=2)
def _coder(name: str) -> BytePairCoder:
    with open(SparkFiles.get(name), "rb") as lines:
        return BytePairCoder(lines.read())


def encode_documents(docs: DataFrame, rank_path: str) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, ids (binary, unsigned 32-bit
    little-endian) and decoded (binary).

    A missing or empty text has no ids.  The rank file travels to every executor once.
    """
    ship_package(docs.sparkSession)
    docs.sparkSession.sparkContext.addFile(rank_path)
    name = rank_path.rsplit("/", 1)[-1]

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = _coder(name)
        for batch in batches:
            texts = batch["text"].tolist()
            for start, stop in slices(texts):
                ids = coder.encode(texts[start:stop])
                yield pd.DataFrame({"doc_id": batch["doc_id"].iloc[start:stop].to_numpy(), "ids": ids,
                                    "decoded": [coder.decode(x) for x in ids]})

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInPandas(encode, "doc_id long, ids binary, decoded binary")


def encoded_digests(docs: DataFrame, rank_path: str) -> DataFrame:
    encoded = encode_documents(docs, rank_path)
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def byte_pair_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes, for every document."""
    return encoded_digests(read_table(spark, data_dir, "documents"),
                           tokenizer_file("byte_bpe_multi_50k.tiktoken"))
