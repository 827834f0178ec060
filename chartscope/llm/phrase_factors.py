"""Substring deduplication by factoring documents against the texts of earlier ones.

The reference is an index of phrases, runs of 13 words, with the smallest document id that has
each of them; it is dealt into blocks by phrase hash.  Every phrase of a document is looked up, and
the words that phrases from earlier documents cover are merged into factors, so a factor may pass
from one earlier text to another.  A greedy parse from left to right, phrase by phrase, would cover
the same words, but it needs the earlier texts at hand one after the other; lookups need no order
and run in parallel.  Words inside factors are duplicates.

Documents are handled in bundles.  A first exchange finds which anchors (the smallest five-word
hash inside a phrase) occur in two documents at all; only phrases around those are looked up.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartscope.llm.corpus import read_table, ship_package
from chartscope.llm.words import window_hashes, word_hashes

PHRASE, ANCHOR = 13, 5
LAST = np.iinfo(np.int64).max  # stands for a missing id: such a document comes after all others
SENT = "block long, bundle long, hashes binary, docs binary"


class Bundle:
    """The phrases of some documents, in order, with their owners."""

    def __init__(self, frame: pd.DataFrame):
        self.ids = frame["doc_id"].to_numpy(np.int64)
        self.texts = [t.encode("utf-8", "replace") for t in frame["text"]]
        self.words, self.counts = word_hashes(self.texts)
        owner = np.repeat(np.arange(len(self.ids)), self.counts)
        n = max(0, len(self.words) - PHRASE + 1)
        self.starts = np.flatnonzero(owner[:n] == owner[len(owner) - n:])
        self.owner = owner[self.starts]

    def anchors(self) -> np.ndarray:
        """The smallest five-word hash in each phrase."""
        least = window_hashes(self.words, ANCHOR)
        for step in (1, 2, 4, 1):  # minima over 2, 4, 8 and 9 neighbours
            least = np.minimum(least[:-step], least[step:])
        return least[self.starts]

    def phrases(self) -> np.ndarray:
        return window_hashes(self.words, PHRASE, salt=7)[self.starts]


def _first_owners(hashes: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct hashes ascending, the smallest document of each, and each hash's place."""
    values, place = np.unique(hashes, return_inverse=True)
    first = np.full(len(values), LAST)
    np.minimum.at(first, place, docs)
    return values, first, place


def _deal(bundle: int, hashes: np.ndarray, docs: np.ndarray, blocks: int) -> pd.DataFrame:
    """One row per block of the index, from ascending hashes."""
    edges = np.array([(b << 64) // blocks for b in range(1, blocks)], np.uint64)
    cuts = [0, *np.searchsorted(hashes, edges).tolist(), len(hashes)]
    rows = [(b, bundle, hashes[x:y].tobytes(), docs[x:y].tobytes())
            for b, (x, y) in enumerate(zip(cuts, cuts[1:])) if x < y]
    return pd.DataFrame(rows, columns=["block", "bundle", "hashes", "docs"])


def _gather(rows: pd.DataFrame) -> np.ndarray:
    return np.frombuffer(b"".join(rows["hashes"]), np.uint64)


def with_bundle(rows: DataFrame, bundles: int) -> DataFrame:
    """Deal ``rows`` (doc_id, text) into bundles.  The text counts too, as many rows can lack an id."""
    return rows.withColumn("bundle", F.pmod(F.xxhash64("doc_id", "text"), F.lit(bundles)))


def duplicate_factors(docs: DataFrame, bundle_docs: int = 2000) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_words, n_removed, factors (start and length
    in words) and kept_text, the words outside all factors joined by one space.

    A phrase counts as known if a document with a smaller id has it; rows that repeat an id do
    not deduplicate each other.  Rows without an id come after all others.  A missing text is
    an empty one.
    """
    spark = docs.sparkSession
    ship_package(spark)
    bundles = docs.count() // bundle_docs + 1
    blocks = bundles
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(int(LAST))).alias("doc_id"),
                       F.coalesce("text", F.lit("")).alias("text"))
    bundled = with_bundle(rows, bundles)

    def send_anchors(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        bundle = Bundle(frame)
        anchors, owner = bundle.anchors(), bundle.owner
        new = np.concatenate([[True], (anchors[1:] != anchors[:-1]) | (owner[1:] != owner[:-1])])[:len(anchors)]
        order = np.lexsort((owner[new], anchors[new]))
        anchors, owner = anchors[new][order], owner[new][order]
        starts = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]])[:len(anchors)])
        ends = np.append(starts[1:], len(anchors)) - 1
        several = owner[starts] != owner[ends] if len(anchors) else np.zeros(0, bool)
        return _deal(key[0], anchors[starts], several.astype(np.uint8), blocks)

    def shared_anchors(frame: pd.DataFrame) -> pd.DataFrame:
        several = np.frombuffer(b"".join(frame["docs"]), bool)
        values, place, counts = np.unique(_gather(frame), return_inverse=True, return_counts=True)
        known = counts > 1
        known[place[several]] = True
        return _answer(frame, known[place])

    def send_phrases(key: tuple, frame: pd.DataFrame, shared: pd.DataFrame) -> pd.DataFrame:
        if not len(shared) or not len(frame):
            return pd.DataFrame(columns=["block", "bundle", "hashes", "docs"])
        bundle = Bundle(frame)
        asked = np.isin(bundle.anchors(), _gather(shared))
        hashes, first, _ = _first_owners(bundle.phrases()[asked], bundle.ids[bundle.owner[asked]])
        return _deal(key[0], hashes, first, blocks)

    def earlier_phrases(frame: pd.DataFrame) -> pd.DataFrame:
        mine = np.frombuffer(b"".join(frame["docs"]), np.int64)
        _, first, place = _first_owners(_gather(frame), mine)
        return _answer(frame, first[place] < mine)

    def _answer(frame: pd.DataFrame, chosen: np.ndarray) -> pd.DataFrame:
        """Tell each bundle which of the hashes it sent were chosen."""
        at, out = 0, []
        for bundle, sent in zip(frame["bundle"], frame["hashes"]):
            hashes = np.frombuffer(sent, np.uint64)
            some = hashes[chosen[at:at + len(hashes)]]
            at += len(hashes)
            if len(some):
                out.append((bundle, some.tobytes()))
        return pd.DataFrame(out, columns=["bundle", "hashes"])

    def factor(key: tuple, frame: pd.DataFrame, earlier: pd.DataFrame) -> pd.DataFrame:
        bundle = Bundle(frame)
        phrases, mine = bundle.phrases(), bundle.ids[bundle.owner]
        _, first, place = _first_owners(phrases, mine)
        known = first[place] < mine
        if len(earlier):
            known |= np.isin(phrases, _gather(earlier))
        inside = np.zeros(len(bundle.words) + 1, np.int64)
        np.add.at(inside, bundle.starts[known], 1)
        np.add.at(inside, bundle.starts[known] + PHRASE, -1)
        inside = np.cumsum(inside)[:-1] > 0
        out, at = [], 0
        for doc_id, text, n in zip(bundle.ids, bundle.texts, bundle.counts):
            words, gone = text.split(), inside[at:at + n]
            at += n
            factors: list[dict[str, int]] = []
            if gone.any():
                edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8))).tolist()
                factors = [{"start": a, "length": b - a} for a, b in zip(edges[::2], edges[1::2])]
                words = [w for w, g in zip(words, gone.tolist()) if not g]
            out.append((doc_id, n, n - len(words), factors, b" ".join(words).decode("utf-8", "replace")))
        return pd.DataFrame(out, columns=["doc_id", "n_words", "n_removed", "factors", "kept_text"])

    by_bundle = bundled.groupBy("bundle")
    answer = "bundle long, hashes binary"
    shared = by_bundle.applyInPandas(send_anchors, SENT).groupBy("block").applyInPandas(shared_anchors, answer)
    asked = by_bundle.cogroup(shared.groupBy("bundle")).applyInPandas(send_phrases, SENT)
    earlier = asked.groupBy("block").applyInPandas(earlier_phrases, answer)
    result = by_bundle.cogroup(earlier.groupBy("bundle")).applyInPandas(
        factor, "doc_id long, n_words long, n_removed long, factors array<struct<start: int, length: int>>, kept_text string")
    return result.withColumn("doc_id", F.nullif("doc_id", F.lit(int(LAST))))


def repeated_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document earlier documents have, and a digest of the rest."""
    found = duplicate_factors(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
