"""Near-duplicate texts by Order MinHash.

A text is its sequence of five-word shingles, each labelled with how often it occurred before,
so that no label repeats within a text.  A sketch takes the few labels with the smallest values
under a seeded hash and keeps them in text order; two texts share it with a chance that grows
with the shingles they have in common and falls when these change places.  Texts that share a
sketch are aligned before they count as near duplicates.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartscope.llm.components import connected_components
from chartscope.llm.corpus import read_table, ship_package, slices, stored
from chartscope.llm.words import mix, window_hashes, word_hashes

SHINGLE = 5
SIMILARITY = 0.8
BLOCK_SHINGLES = 1_000_000  # shingles of one sketch's texts that are compared at a time


def labelled_shingles(hashes: np.ndarray) -> np.ndarray:
    """The shingles of one text in order, each mixed with its number of earlier occurrences.

    A text of fewer than five words is one shingle.
    """
    shingles = window_hashes(hashes, min(SHINGLE, len(hashes)))
    order = np.argsort(shingles, kind="stable")
    ranked = shingles[order]
    new = np.concatenate([[True], ranked[1:] != ranked[:-1]])
    if new.all():
        return shingles
    at = np.arange(len(ranked))
    earlier = np.empty_like(at)
    earlier[order] = at - np.maximum.accumulate(np.where(new, at, 0))
    return np.where(earlier > 0, mix(shingles + earlier.astype(np.uint64)), shingles)


def order_sketches(labels: np.ndarray, count: int, minima: int) -> np.ndarray:
    """``count`` sketches of a text, each from its ``minima`` smallest labels in text order."""
    minima = min(minima, len(labels))
    seeds = mix(np.arange(1, count + 1, dtype=np.uint64))
    out = np.empty(count, np.uint64)
    step = max(1, 2_000_000 // len(labels))
    for at in range(0, count, step):
        values = (labels ^ seeds[at:at + step, None]) * np.uint64(0x9E3779B97F4A7C15)
        values ^= values >> np.uint64(32)
        places = np.argpartition(values, minima - 1, axis=1)[:, :minima] if minima < len(labels) else \
            np.broadcast_to(np.arange(minima), (len(values), minima))
        chosen = labels[np.sort(places, axis=1)]
        total = seeds[at:at + step].copy()
        for k in range(minima):
            total = mix(total + chosen[:, k])
        out[at:at + step] = total
    return out


def alignment_similarity(a: np.ndarray, b: np.ndarray, least: float) -> float:
    """Shingles in the best common order, divided by all shingles of both texts.

    Only pairs within a band around the diagonal can belong to an alignment that reaches
    ``least``: beyond it too many shingles would stay unmatched.  Labels don't repeat within
    a text, so the best alignment is the longest run of pairs that ascends in both.
    """
    together = len(a) + len(b)
    band = together * (1 - least) / (1 + least)
    if abs(len(a) - len(b)) > band:
        return 0.0
    _, i, j = np.intersect1d(a, b, return_indices=True)
    order = np.argsort(i)
    i, j = i[order], j[order]
    j = j[np.abs(i - j) <= band]
    if len(j) / (together - len(j)) < least:
        return 0.0
    if (np.diff(j) < 0).any():
        tails: list[int] = []
        for x in j.tolist():
            at = bisect_left(tails, x)
            tails[at:at + 1] = [x]
        matched = len(tails)
    else:
        matched = len(j)
    return matched / (together - matched)


def _words_of(texts: list[str]) -> Iterator[tuple[int, np.ndarray]]:
    """Position and word hashes of every text that has words."""
    for start, stop in slices(texts, 1_000_000):
        hashes, counts = word_hashes([t.encode("utf-8", "replace") for t in texts[start:stop]])
        for i, words in enumerate(np.split(hashes, np.cumsum(counts)[:-1]), start):
            if len(words):
                yield i, words


def text_sketches(docs: DataFrame, count: int, minima: int) -> DataFrame:
    """Per row with words: doc_id, content (a hash of its exact sequence of words), sketches."""

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, rows = batch["doc_id"].tolist(), []
            for i, words in _words_of(batch["text"].tolist()):
                place = np.arange(1, len(words) + 1, dtype=np.uint64)
                content = b"".join(mix(words ^ mix(place * np.uint64(s))).sum().tobytes() for s in (3, 5))
                sketches = order_sketches(labelled_shingles(words), count, minima)
                rows.append((ids[i], content, sketches.view(np.int64)))
            yield pd.DataFrame(rows, columns=["doc_id", "content", "sketches"])

    return docs.mapInPandas(sketch, "doc_id long, content binary, sketches array<long>")


def candidate_pairs(texts: DataFrame) -> DataFrame:
    """First pairs (src, dst) to compare among ``texts`` (doc_id, sketches) of distinct contents.

    Texts with a common sketch are compared with one of them, the text whose sketches are
    shared most.  In a family of copies that is the text closest to all others, so most of a
    family hangs together after this step; ``links_between_families`` compares the rest.
    """
    slim = texts.select("doc_id", F.posexplode("sketches").alias("place", "sketch"))
    groups = slim.groupBy("place", "sketch").agg(F.count("*").alias("members")).where("members > 1")
    shared = stored(slim.join(groups, ["place", "sketch"]), "shared-sketches")
    fame = shared.groupBy("doc_id").agg(F.sum("members").alias("fame"))
    centres = shared.join(fame, "doc_id").groupBy("place", "sketch").agg(
        F.max_by("doc_id", F.struct("fame", -F.col("doc_id"))).alias("centre"))
    return (shared.join(centres, ["place", "sketch"]).where("doc_id != centre")
            .select(F.least("doc_id", "centre").alias("src"), F.greatest("doc_id", "centre").alias("dst")).distinct())


def text_labels(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """doc_id, labels and their number (size) of the texts in ``docs`` that are in a pair.

    Shingles travel as 32-bit hashes.  The texts are picked by a merge join at every size, so
    that cost grows with the input alone.
    """

    def label(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids = batch["doc_id"].tolist()
            yield pd.DataFrame([(ids[i], len(labels), labels.astype(np.uint32).tobytes()) for i, labels in
                                ((i, labelled_shingles(words)) for i, words in _words_of(batch["text"].tolist()))],
                               columns=["doc_id", "size", "labels"])

    named = pairs.select(F.explode(F.array("src", "dst")).alias("doc_id")).distinct()
    return docs.join(named.hint("merge"), "doc_id", "left_semi").mapInPandas(label, "doc_id long, size long, labels binary")


def verified_links(labels: DataFrame, pairs: DataFrame, similarity: float) -> DataFrame:
    """The ``pairs`` whose texts align with at least ``similarity``."""

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            good = [alignment_similarity(np.frombuffer(a, np.uint32), np.frombuffer(b, np.uint32),
                                         similarity) >= similarity for a, b in zip(batch["a"], batch["b"])]
            yield batch.loc[good, ["src", "dst"]]

    labels = labels.drop("size")
    return (pairs.join(labels.withColumnsRenamed({"doc_id": "src", "labels": "a"}), "src")
            .join(labels.withColumnsRenamed({"doc_id": "dst", "labels": "b"}), "dst")
            .mapInPandas(verify, "src long, dst long"))


def family_links(group: pd.DataFrame, similarity: float) -> pd.DataFrame:
    """Links (src, dst) that join the families of some texts with a common sketch.

    Every text that ``asks`` is compared with all that ``answer`` and belong to another family,
    unless the two met at an earlier sketch.  Texts whose families a link has joined need no
    comparison any more.
    """
    ids, family = group["doc_id"].to_numpy(), group["family"].to_numpy().copy()
    asks, answers, outside = (group[c].to_numpy(bool) for c in ("asks", "answers", "outside"))
    earlier = np.stack(group["sketches"].to_numpy())[:, :int(group["place"].iloc[0])]
    labels = [np.frombuffer(x, np.uint32) for x in group["labels"]]
    sizes = np.fromiter(map(len, labels), np.int64, len(labels))
    values, codes = np.unique(np.concatenate(labels), return_inverse=True)
    starts = np.cumsum(sizes) - sizes
    mine, found = np.zeros(len(values), bool), []
    for i in np.flatnonzero(asks):
        # Two texts that both ask meet twice; the smaller id's turn counts.
        others = answers & (family != family[i]) & ~(outside & (ids < ids[i]))
        others[others] = ~(earlier[others] == earlier[i]).any(1)
        if not others.any():
            continue
        own = codes[starts[i]:starts[i] + sizes[i]]
        mine[own] = True
        common = np.add.reduceat(mine[codes], starts, dtype=np.int64)
        mine[own] = False
        for j in np.flatnonzero(others & (common >= similarity * (sizes + sizes[i] - common) - 1e-6)):
            if family[j] != family[i] and alignment_similarity(labels[i], labels[j], similarity) >= similarity:
                found.append((ids[i], ids[j]))
                family[family == family[j]] = family[i]
    return pd.DataFrame(found, columns=["src", "dst"])


def links_between_families(texts: DataFrame, labels: DataFrame, families: DataFrame, similarity: float) -> DataFrame:
    """Links among ``texts`` (doc_id, sketches) that join ``families`` (node, label).

    Texts that share a sketch but no family are all compared, save two that have a sketch to
    themselves, as one of them was its centre.  One of each such pair lies outside the sketch's
    largest family, so only texts outside it ask the others.  Blocks of those that
    ask meet blocks of all, which bounds a task whatever the size of a group.
    """
    key = ["place", "sketch"]
    sizes = labels.groupBy("doc_id").agg(F.sum("size").alias("size"))
    members = stored(texts.join(sizes, "doc_id").join(families.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "doc_id", "size", F.coalesce("label", "doc_id").alias("family"), "sketches"), "family-members")
    placed = members.select("*", F.posexplode("sketches").alias(*key))
    blocks = lambda size: F.ceil(size / BLOCK_SHINGLES).cast("int")
    largest = F.struct("members", "family")
    groups = (placed.groupBy(*key, "family").agg(F.count("*").alias("members"), F.sum("size").alias("size"))
              .groupBy(*key).agg(F.count("*").alias("families"), F.sum("members").alias("texts"), F.max_by("family", largest).alias("main"),
                                 blocks(F.sum("size")).alias("answering"),
                                 blocks(F.sum("size") - F.max_by("size", largest)).alias("asking"))
              .where("families > 1 and texts > 2").drop("families", "texts"))
    own = lambda blocks: F.pmod(F.xxhash64("doc_id"), F.col(blocks)).cast("int")
    upto = lambda blocks: F.sequence(F.lit(0), F.col(blocks) - 1)
    cell = lambda ask, answer: F.struct(ask.alias("ask"), answer.alias("answer"))
    outside = F.col("family") != F.col("main")
    to_ask = F.when(outside, F.transform(upto("answering"), lambda b: cell(own("asking"), b))).otherwise(F.array())
    to_answer = F.transform(upto("asking"), lambda b: cell(b, own("answering")))
    meets = (placed.join(groups, key).withColumn("outside", outside)
             .withColumn("cell", F.explode(F.array_union(to_ask, to_answer)))
             .select("doc_id", "family", "sketches", "outside", *key, "cell.*",
                     (outside & (F.col("cell.ask") == own("asking"))).alias("asks"),
                     (F.col("cell.answer") == own("answering")).alias("answers")))
    return (meets.join(labels.select("doc_id", "labels"), "doc_id").groupBy(*key, "ask", "answer")
            .applyInPandas(lambda group: family_links(group, similarity), "src long, dst long"))


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY, count: int = 24,
                           minima: int = 3) -> DataFrame:
    """Per document id of ``docs`` (doc_id, text): class_id, the smallest id that links reach,
    and kept, whether it is that document.

    Texts with the same words in the same order are one text.  Texts without words and missing
    texts are near duplicates of nothing.  Rows without an id are left out; rows that repeat an
    id count once, and any of their texts can link it.
    """
    ship_package(docs.sparkSession)
    texts = docs.where("doc_id is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    sketched = stored(text_sketches(texts, count, minima), "order-sketches")
    first = sketched.groupBy("content").agg(F.min("doc_id").alias("src"))
    copies = (sketched.select("doc_id", "content").join(first, "content").where("doc_id != src")
              .select("src", F.col("doc_id").alias("dst")))
    one_each = sketched.join(first.withColumnRenamed("src", "doc_id"), ["content", "doc_id"])
    pairs = stored(candidate_pairs(one_each), "near-pairs")
    labels = stored(text_labels(texts, pairs), "shingles")
    links = stored(copies.unionByName(verified_links(labels, pairs, similarity)), "near-links")
    between = links_between_families(one_each, labels, connected_components(links), similarity)
    classes = connected_components(links.unionByName(between))
    return (texts.select("doc_id").distinct()
            .join(classes.withColumnsRenamed({"node": "doc_id", "label": "class_id"}), "doc_id", "left")
            .withColumn("class_id", F.coalesce("class_id", "doc_id"))
            .withColumn("kept", F.col("class_id") == F.col("doc_id")))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near-duplicate texts that every document belongs to."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"))
