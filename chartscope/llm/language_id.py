"""Language identification with unigram piece models, summed over all segmentations.

The pieces of a fixed public vocabulary get one probability per language.  The probability of
a word is the sum over every way to cut it into pieces, found by the forward algorithm; a text
is scored by the words in it.  Expectation maximisation fits the probabilities to the words of
labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartscope.llm.corpus import (id_remainder, read_table, sample_per_group, ship_package,
                                   slices, tokenizer_file)
from chartscope.llm.hashindex import HashIndex

WORD = regex.compile(r"\p{L}[\p{L}\p{M}]*")
START = "▁"  # marks the start of a word in the vocabulary
BASE = np.uint64(0x100000001B3)
UNDETERMINED = "und"


def vocabulary(path: str) -> list[str]:
    """Lower-case pieces of letters in a sentencepiece model."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    pieces = (model.id_to_piece(i) for i in range(model.get_piece_size()))
    return sorted({p for p in pieces if p == p.lower()
                   and p.removeprefix(START).isalpha()})


def _codes(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Characters of the words as one padded matrix, and the words' lengths."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    codes = np.zeros((len(words), int(sizes.max())), np.uint64)
    codes[np.arange(codes.shape[1]) < sizes[:, None]] = np.frombuffer(
        "".join(words).encode("utf-32-le", "replace"), "<u4")
    return codes, sizes


class PieceLattice:
    """Finds the pieces at every position of many words and sums over segmentations."""

    def __init__(self, pieces: list[str]):
        self.unknown = len(pieces)  # any single character that is no piece
        codes, sizes = _codes(pieces)
        self.longest = codes.shape[1]
        hashes = np.zeros(len(pieces), np.uint64)
        for k in range(codes.shape[1]):
            hashes = np.where(k < sizes, hashes * BASE + codes[:, k] + np.uint64(1), hashes)
        hashes, first = np.unique(hashes, return_index=True)
        self.index = HashIndex(hashes, first)

    def edges(self, codes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """[k, word, j]: the piece of k + 1 characters that ends after character j, or -1."""
        n, width = codes.shape
        out = np.full((min(self.longest, width), n, width), -1, np.int32)
        hashes = np.zeros((n, width), np.uint64)
        inside = np.arange(width) < sizes[:, None]
        for k in range(len(out)):
            hashes = hashes[:, :width - k] * BASE + codes[:, k:] + np.uint64(1)
            out[k, :, k:] = np.where(inside[:, k:], self.index[hashes], -1)
        out[0] = np.where(inside & (out[0] < 0), self.unknown, out[0])
        return out

    @staticmethod
    def forward(edges: np.ndarray, sizes: np.ndarray, chances: np.ndarray) -> np.ndarray:
        """Log probability of each word under each column of ``chances`` (one row per piece,
        a row for unknown characters, and a last row of zeros)."""
        span, n, width = edges.shape
        recent = np.zeros((span, n, chances.shape[1]))  # recent[k]: the sum up to j - k - 1
        recent[0] = 1
        scale, out = np.zeros((n, chances.shape[1])), np.zeros((n, chances.shape[1]))
        for j in range(width):
            total = (recent[:min(span, j + 1)] * chances[edges[:j + 1, :, j]]).sum(0)
            recent = np.concatenate([total[None], recent[:-1]])
            ends = sizes == j + 1
            out[ends] = np.log(total[ends]) + scale[ends]
            if j % 16 == 15:  # keep the sums of long words within range
                top = np.maximum(recent.max(0), 1e-300)
                recent, scale = recent / top, scale + np.log(top)
        return out


def fit_piece_chances(words: pd.DataFrame, languages: list[str], lattice: PieceLattice,
                      rounds: int = 4) -> np.ndarray:
    """Piece probabilities per language from word counts (lang, word, n)."""
    n_pieces = lattice.unknown + 1
    chances = np.zeros((n_pieces + 1, len(languages)))
    for column, language in enumerate(languages):
        mine = words[words["lang"] == language]
        weight_of = mine["n"].to_numpy(float)
        groups = [np.flatnonzero(mine["word"].str.len().to_numpy() // 8 == g)
                  for g in range(9)]
        chance = np.append(np.full(n_pieces, 1 / n_pieces), 0.0)
        texts = mine["word"].tolist()
        prepared = []
        for rows in (g for g in groups if len(g)):
            codes, sizes = _codes([texts[r] for r in rows])
            prepared.append((lattice.edges(codes, sizes), sizes, weight_of[rows]))
        for _ in range(rounds):
            expected = np.zeros(n_pieces + 1)
            for edges, sizes, weight in prepared:
                expected += _expected_counts(edges, sizes, weight, chance)
            # A little mass for every piece, and little for characters never seen.
            expected = expected[:-1] + 0.01
            chance = np.append(expected / expected.sum(), 0.0)
        chances[:, column] = chance
    chances[lattice.unknown] = 1e-7
    return chances


def _expected_counts(edges: np.ndarray, sizes: np.ndarray, weight: np.ndarray,
                     chance: np.ndarray) -> np.ndarray:
    """Forward-backward: how often each piece is used, over all segmentations of the words."""
    span, n, width = edges.shape
    each = chance[edges]
    before = np.zeros((n, width + 1))
    before[:, 0] = 1
    for j in range(width):
        for k in range(min(span, j + 1)):
            before[:, j + 1] += before[:, j - k] * each[k, :, j]
    after = np.zeros((n, width + 1))
    after[np.arange(n), sizes] = 1
    for j in range(width - 1, -1, -1):
        for k in range(min(span, j + 1)):
            after[:, j - k] += each[k, :, j] * after[:, j + 1]
    share = weight / np.maximum(before[np.arange(n), sizes], 1e-300)
    counts = np.zeros(len(chance))
    for k in range(span):
        used = before[:, :width - k] * each[k, :, k:] * after[:, k + 1:] * share[:, None]
        counts += np.bincount(edges[k, :, k:].ravel() % len(chance), used.ravel(), len(chance))
    return counts


class LanguageScorer:
    """Scores texts; remembers the scores of the tokens between white space."""

    def __init__(self, pieces: list[str], chances: np.ndarray, limit: int = 250_000):
        self.lattice, self.chances, self.limit = PieceLattice(pieces), chances, limit
        self._forget()

    def _forget(self) -> None:
        self.row: dict[str, int] = {}
        self.scores = np.zeros((0, self.chances.shape[1] + 1))  # last column: words in it

    def _learn(self, tokens: list[str]) -> None:
        cut = [[START + w for w in WORD.findall(t.lower())] for t in tokens]
        words = list({w for row in cut for w in row})
        score = np.zeros((len(words), self.chances.shape[1] + 1))
        score[:, -1] = 1
        classes = np.ceil(np.log2(np.fromiter(map(len, words), float, len(words))) * 2)
        for c in np.unique(classes):
            rows = np.flatnonzero(classes == c)
            for at in range(0, len(rows), 20_000):
                some = rows[at:at + 20_000]
                codes, sizes = _codes([words[r] for r in some])
                score[some, :-1] = self.lattice.forward(self.lattice.edges(codes, sizes), sizes, self.chances)
        place = {w: i for i, w in enumerate(words)}
        owner = np.repeat(np.arange(len(cut)), [len(row) for row in cut])
        new = np.zeros((len(cut), score.shape[1]))
        np.add.at(new, owner, score[[place[w] for row in cut for w in row]])
        self.row.update(zip(tokens, range(len(self.scores), len(self.scores) + len(tokens))))
        self.scores = np.concatenate([self.scores, new])

    def totals(self, texts: list[str]) -> np.ndarray:
        """Per text: the log probability in each language, then the number of words."""
        out = np.zeros((len(texts), self.chances.shape[1] + 1))
        for start, stop in slices(texts):
            if len(self.row) > self.limit:
                self._forget()
            cut = [text.split() for text in texts[start:stop]]
            new = {token for row in cut for token in row}.difference(self.row)
            if new:
                self._learn(list(new))
            for i, row in enumerate(cut, start):
                if row:
                    out[i] = self.scores[list(map(self.row.__getitem__, row))].sum(0)
        return out


def word_counts(docs: DataFrame, per_language: int) -> DataFrame:
    """The ``per_language`` most frequent words of each language of ``docs`` (text, lang)."""
    from pyspark.sql import Window

    words = docs.select("lang", F.explode(F.regexp_extract_all(
        F.lower("text"), F.lit(r"\p{L}[\p{L}\p{M}]*"), F.lit(0))).alias("word"))
    counts = words.where(F.length("word") < 64).groupBy("lang", "word").agg(F.count("*").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "word")
    return (counts.withColumn("place", F.row_number().over(order))
            .where(F.col("place") <= per_language)
            .select("lang", F.concat(F.lit(START), "word").alias("word"), "n"))


def identify_languages(docs: DataFrame, labelled: DataFrame, model_path: str,
                       sample_docs: int = 1500, sample_words: int = 20_000) -> DataFrame:
    """Add lang_pred and score to the rows of ``docs`` (any columns, among them text).

    ``labelled`` (doc_id, text, lang) teaches the languages; the fit reads about
    ``sample_docs`` documents and at most ``sample_words`` distinct words of each.  The score
    is the posterior probability of the predicted language.  A text that is missing or has no
    letter gets ``und`` and 0; with no labelled document at all every text does.
    """
    ship_package(docs.sparkSession)
    taught = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    words = word_counts(sample_per_group(taught, "lang", "doc_id", sample_docs), sample_words).toPandas()
    languages = sorted(words["lang"].unique())
    pieces = vocabulary(model_path)
    chances = fit_piece_chances(words, languages, PieceLattice(pieces))
    shared = docs.sparkSession.sparkContext.broadcast((pieces, chances, languages))

    @F.pandas_udf("struct<lang_pred string, score double>")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        pieces, chances, languages = shared.value
        scorer = LanguageScorer(pieces, chances) if languages else None
        for texts in batches:
            if not languages:
                yield pd.DataFrame({"lang_pred": UNDETERMINED, "score": 0.0}, index=texts.index)
                continue
            totals = scorer.totals(texts.fillna("").tolist())
            best = totals[:, :-1].argmax(1)
            gap = totals[:, :-1] - totals[:, :-1].max(1, keepdims=True)
            some = totals[:, -1] > 0
            yield pd.DataFrame({
                "lang_pred": np.where(some, np.array(languages, object)[best], UNDETERMINED),
                "score": np.where(some, 1 / np.exp(gap).sum(1), 0.0)})

    return (docs.withColumn("_found", predict("text"))
            .withColumns({"lang_pred": F.col("_found.lang_pred"), "score": F.col("_found.score")})
            .drop("_found"))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, learned from two thirds of them."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(id_remainder(F.col("doc_id"), 3) == 1, F.lit(False))
    teach = docs.where(id_remainder(F.col("doc_id"), 3) != 1).select("doc_id", "text", "lang")
    found = identify_languages(docs.select("doc_id", "text"), teach,
                               tokenizer_file("piece_bpe_32k.model"))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
