"""Document quality from a linear-chain conditional random field over lines.

Each line is good or bad.  Its features are binned surface measures of the line itself and of
the lines before and after it; the chain adds how labels follow each other.  Forward-backward
gives every line its chance to be good, and the length-weighted mean is the document's score.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartscope.llm.corpus import (id_remainder, read_table, sample_per_group, ship_package,
                                   slices)

NOT_MARKS = bytes(range(33)) + string.ascii_letters.encode() + string.digits.encode() + bytes(range(127, 256))
CAPITALS, DIGITS = string.ascii_uppercase.encode(), string.digits.encode()
# Upper edges of the bins of each measure, in the order in which `line_measures` gives them.
BINS = [
    np.array([0.01, 0.03, 0.06, 0.1, 0.2, 0.35]),  # share of punctuation and symbols
    np.array([0.02, 0.06, 0.15, 0.3, 0.6]),  # share of capitals
    np.array([0.01, 0.05, 0.2, 0.5]),  # share of digits
    np.array([0.15, 0.3, 0.5, 0.7, 0.85]),  # share of distinct words
    np.array([2.0, 4, 6, 9, 14]),  # mean length of words
    np.array([1.0, 10, 40, 120, 400]),  # length
    np.array([0.5]),  # whether the document had the same line before
]
WIDTH = 1 + max(map(len, BINS))


def line_measures(text: str, seen_from: int = 20) -> list[tuple[float, ...]]:
    """One tuple per line with visible characters; a text without any has one empty line."""
    rows, seen = [], set()
    for line in text.encode("utf-8", "replace").split(b"\n"):
        words = line.split()
        if not words:
            continue
        size, n = len(line), len(words)
        rows.append((len(line.translate(None, NOT_MARKS)) / size,
                     1 - len(line.translate(None, CAPITALS)) / size,
                     1 - len(line.translate(None, DIGITS)) / size,
                     len(set(words)) / n if n >= 8 else 1.0,
                     size / n, size, float(size >= seen_from and line in seen)))
        seen.add(line)
    return rows or [(0.0, 0.0, 0.0, 1.0, 0.0, 0.0, 0.0)]


def line_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bins of all lines (line, measure), the lines' lengths, and the number of lines per text."""
    rows = [line_measures(text) for text in texts]
    flat = np.array([m for row in rows for m in row])
    bins = np.stack([np.searchsorted(edges, flat[:, k], "right") for k, edges in enumerate(BINS)], 1)
    return bins.astype(np.uint8), flat[:, 5] + 1, np.fromiter(map(len, rows), np.int64, len(rows))


class LineField:
    """Weights by place (previous, own and next line), measure and bin, and the bonus for two
    bad or two good lines in a row."""

    def __init__(self) -> None:
        self.weights = np.zeros((3, len(BINS), WIDTH))
        self.bias = np.zeros(1)
        self.same = np.zeros(2)

    @staticmethod
    def _neighbours(counts: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each place, the lines that have such a neighbour, and that neighbour."""
        line = np.arange(counts.sum())
        stops = np.cumsum(counts)
        first, last = np.zeros(len(line), bool), np.zeros(len(line), bool)
        first[stops - counts], last[stops - 1] = True, True
        return [(line[~first], line[~first] - 1), (line, line), (line[~last], line[~last] + 1)]

    def line_scores(self, bins: np.ndarray, counts: np.ndarray) -> np.ndarray:
        out = np.full(len(bins), self.bias[0])
        for place, (line, other) in enumerate(self._neighbours(counts)):
            for k in range(len(BINS)):
                out[line] += self.weights[place, k][bins[other, k]]
        return out

    def marginals(self, scores: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each line's chance to be good, and per text the expected number of neighbouring
        pairs that are both bad and both good."""
        chance, pairs = np.zeros(len(scores)), np.zeros((len(counts), 2))
        starts = np.cumsum(counts) - counts
        classes = np.ceil(np.log2(counts) * 2)
        follow = np.exp(np.diag(self.same))
        for c in np.unique(classes):
            texts = np.flatnonzero(classes == c)
            size, steps = counts[texts], int(counts[texts].max())
            there = np.arange(steps) < size[:, None]
            at = np.where(there, starts[texts][:, None] + np.arange(steps), 0)
            good = 1 / (1 + np.exp(-np.clip(scores[at], -30, 30)))
            local = np.stack([1 - good, good], 2)
            ahead, back = np.empty_like(local), np.ones_like(local)
            state = np.full((len(texts), 2), 0.5)
            for t in range(steps):
                state = (state @ follow if t else state) * local[:, t]
                state = state / state.sum(1, keepdims=True)
                ahead[:, t] = state
            for t in range(steps - 2, -1, -1):
                later = (local[:, t + 1] * back[:, t + 1]) @ follow.T
                back[:, t] = np.where(there[:, t + 1, None], later / later.sum(1, keepdims=True), 1)
            both = ahead * back
            chance[at[there]] = (both[:, :, 1] / both.sum(2))[there]
            joint = ahead[:, :-1, :, None] * follow * (local * back)[:, 1:, None, :]
            joint = joint / joint.sum((2, 3), keepdims=True) * there[:, 1:, None, None]
            pairs[texts] = np.stack([joint[:, :, 0, 0].sum(1), joint[:, :, 1, 1].sum(1)], 1)
        return chance, pairs

    def fit(self, bins: np.ndarray, counts: np.ndarray, good: np.ndarray, rounds: int = 200,
            rate: float = 0.1, shrink: float = 0.002) -> LineField:
        """Maximise the likelihood of labels that hold for all lines of a text (Adam steps)."""
        label = np.repeat(good, counts).astype(float)
        pair_labels = np.stack([(1 - good) * (counts - 1), good * (counts - 1)], 1)
        near = self._neighbours(counts)
        values = [self.weights, self.bias, self.same]
        mean, square = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
        for step in range(1, rounds + 1):
            chance, pairs = self.marginals(self.line_scores(bins, counts), counts)
            error = label - chance
            slope = [np.zeros_like(self.weights), np.array([error.sum()]), (pair_labels - pairs).sum(0)]
            for place, (line, other) in enumerate(near):
                for k in range(len(BINS)):
                    slope[0][place, k] = np.bincount(bins[other, k], error[line], WIDTH)
            for value, g, m, s in zip(values, slope, mean, square):
                g = g / len(counts) - shrink * value
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                value += rate * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-8)
        return self

    def scores(self, texts: list[str]) -> np.ndarray:
        """Length-weighted mean of the lines' chances to be good, per text."""
        out = np.zeros(len(texts))
        for start, stop in slices(texts):
            bins, sizes, counts = line_features(texts[start:stop])
            chance, _ = self.marginals(self.line_scores(bins, counts), counts)
            owner = np.repeat(np.arange(stop - start), counts)
            out[start:stop] = np.bincount(owner, chance * sizes) / np.bincount(owner, sizes)
        return np.clip(out, 0, 1)


def fit_line_field(docs: DataFrame, labels: DataFrame, per_label: int = 2000,
                   run_lines: int = 128) -> LineField:
    """Fit on a bounded sample: about ``per_label`` documents of each quality.

    Long documents take part as runs of ``run_lines`` lines, each a chain of its own.

    ``labels`` (doc_id, quality) may repeat a document; one with contradicting labels is left
    out.  Without any labelled document every line is as likely good as bad.
    """
    ship_package(docs.sparkSession)
    clear = (labels.where(F.col("quality").isNotNull()).groupBy("doc_id")
             .agg(F.min("quality").alias("quality"), F.max("quality").alias("other"))
             .where(F.col("quality") == F.col("other")))
    chosen = sample_per_group(clear.select("doc_id", "quality"), "quality", "doc_id", per_label)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            runs = [(quality, bins[at:at + run_lines].tobytes())
                    for quality, text in zip(batch["quality"].tolist(), batch["text"].tolist())
                    for bins in [line_features([text])[0]] for at in range(0, len(bins), run_lines)]
            yield pd.DataFrame(runs, columns=["quality", "bins"])

    sample = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
              .join(F.broadcast(chosen), "doc_id")  # bounded by per_label
              .select("quality", "text").mapInPandas(measure, "quality int, bins binary").toPandas())
    field = LineField()
    if len(sample):
        bins = np.frombuffer(b"".join(sample["bins"]), np.uint8).reshape(-1, len(BINS))
        counts = sample["bins"].map(len).to_numpy() // len(BINS)
        field.fit(bins, counts, (sample["quality"].to_numpy() > 0).astype(int))
    return field


def score_quality(docs: DataFrame, field: LineField) -> DataFrame:
    """Add score (0 to 1, higher is better) to ``docs``, in place of a column of that name.

    A missing text counts as empty."""
    ship_package(docs.sparkSession)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(field.scores(texts.fillna("").tolist()), index=texts.index)

    return docs.withColumn("score", score("text"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, learned from three quarters of the labelled ones."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    field = fit_line_field(docs, labels.where(id_remainder(F.col("doc_id"), 4) != 2))
    held_out = F.coalesce(id_remainder(F.col("doc_id"), 4) == 2, F.lit(False))
    scored = score_quality(docs.select("doc_id", "text"), field)
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))
