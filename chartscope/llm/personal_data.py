"""Personal data in texts: exact patterns, and a conditional random field for other spellings.

The patterns find e-mail and IPv4 addresses, payment cards and international phone numbers.  The
field labels the words of a text by their shapes and those of their neighbours.  It is learned
from a small table of labelled lines and finds what the patterns can't state, such as local phone
numbers.  What the patterns find always stays.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from importlib import resources
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartscope.llm.corpus import read_table, ship_package, slices

KINDS = ["email", "ip", "card", "phone"]
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NOT_DIGIT = re.compile("[^0-9]")
MARKED = re.compile(r"\{(\w+):([^{}]+)\}")


def is_octet(digits: str) -> bool:
    value = digits.lstrip("0") or "0"
    return len(value) < 4 and int(value) < 256


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of all matches, by kind and start.

    An address is found from its @ sign, so that long words without one are read only once.
    """
    found, end = [], 0
    for match in DOMAIN.finditer(text):
        start = match.start()
        while start > end and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < match.start():
            end = match.end()
            found.append((0, start, end))
    found += [(1, *m.span()) for m in IP.finditer(text) if all(is_octet(part) for part in m[0].split("."))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(digits := NOT_DIGIT.sub("", m[0])) <= 19 and passes_luhn(digits):
            found.append((2, *m.span()))
    found += [(3, *m.span()) for m in PHONE.finditer(text) if 8 <= len(NOT_DIGIT.sub("", m[0])) <= 15]
    return found


def _shape_classes() -> np.ndarray:
    """The shape of every character: 9, A, a or a blank; ASCII marks stay, others become ~."""
    def shape(x: str) -> str:
        if x.isspace():
            return " "
        if x.isdigit():
            return "9"
        if x.isalpha():
            return "A" if x.isupper() else "a"
        return x if " " < x < "\x7f" else "~"

    # Beyond the first planes of letters, all characters count as letters.
    return np.frombuffer("".join(shape(chr(c)) for c in range(0x3100)).encode() + b"a", np.uint8)


SHAPES = _shape_classes()
LONGEST = 80  # longer words share one shape
EDGE = b""  # the shape of the place before the first and after the last word
MARKS = b"\"'`,;:!?<>[]{}&*#$%~=|\\_"


def word_shapes(text: str) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The shapes of all words, and where these start and end."""
    shapes = SHAPES[np.minimum(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4"), len(SHAPES) - 1)]
    edges = np.diff(np.concatenate([[True], shapes == 32, [True]]).astype(np.int8))
    return shapes.tobytes().split(), np.flatnonzero(edges == -1), np.flatnonzero(edges == 1)


def shape_features(shape: bytes) -> list[str]:
    """What a word's shape tells: its pattern with the lengths of digit runs, and its parts."""
    if len(shape) > LONGEST:
        return ["long"]
    core = shape.strip(MARKS).rstrip(b".)") or shape[:1]
    pattern = "".join(f"{len(run)}d" if run[:1] == "9" else run for run in re.findall("9+|[Aa]+|.", core.decode()))
    digits = core.count(b"9")
    letters = core.count(b"a") + core.count(b"A")
    return [
        "pattern " + re.sub("[Aa]+", "a", pattern),
        f"digits {digits if digits < 5 else 5 if digits < 8 else 8 if digits < 13 else 13}",
        f"letters {'none' if not letters else 'all' if letters == len(core) else 'some'}{core[:1] == b'A'}",
        f"at {core.find(b'@') > 0}", f"dots {min(core.count(b'.'), 4)}", f"colons {min(core.count(b':'), 3)}",
        f"pair {b'::' in core} {bool(digits)}", f"dashes {min(core.count(b'-'), 3)}", f"slash {b'/' in core}",
        f"opens {core[:1].decode() if core[:1] in (b'(', b'+', b'@', b'$') else ''}", f"stops {shape[-1:] in (b',', b';', b'.')}",
    ]


class ShapeField:
    """A linear-chain conditional random field.  Label 0 is other text; kind k begins with label
    2k + 1 and goes on with 2k + 2.  Before the first and after the last word stands label 0."""

    LABELS = 2 * len(KINDS) + 1

    def __init__(self) -> None:
        self.features: dict[str, int] = {}
        self.weights = np.zeros((3, 1, self.LABELS))  # by place (previous, own, next), feature, label
        self.follow = np.zeros((self.LABELS, self.LABELS))
        self.forget()

    def forget(self) -> None:
        """Drop the stored scores of shapes."""
        self.known: dict[bytes, int] = {}
        self.table = np.zeros((1024, 3, self.LABELS))
        self.slack = (self.follow[:, :, None] + self.follow[None]).max(1) - self.follow[:, :1] - self.follow[:1]

    def _ids(self, shape: bytes) -> list[int]:
        return [self.features[f] for f in shape_features(shape) if f in self.features] if shape else [0]

    def _learn(self, shapes: Iterable[bytes]) -> None:
        for shape in shapes:
            if len(self.known) == len(self.table):
                self.table = np.concatenate([self.table, np.zeros_like(self.table)])
            self.table[len(self.known)] = self.weights[:, self._ids(shape)].sum(1)
            self.known[shape] = len(self.known)

    def scores(self, documents: list[list[bytes]]) -> np.ndarray:
        """Score of each label for all words, the documents one after another with an edge between."""
        words = [EDGE]
        for document in documents:
            words += document
            words.append(EDGE)
        if len(self.known) > 200_000:
            self.forget()
        self._learn(set(words).difference(self.known))
        ids = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        out = self.table[ids, 1]
        out[1:] += self.table[ids[:-1], 0]
        out[:-1] += self.table[ids[1:], 2]
        out[ids == self.known[EDGE], 1:] = -np.inf
        return out

    def labels(self, documents: list[list[bytes]]) -> np.ndarray:
        """The best labels of all words, edges included, by Viterbi.

        A word is other text for certain where that leads by more than any two transitions could
        win back.  Such words cut the chain into short runs, which are decoded many at a time.
        """
        scores = self.scores(documents)
        best = np.zeros(len(scores), np.int64)
        open_ = np.concatenate([[False], scores[:, 0] - scores[:, 1:].max(1) <= self.slack.max(), [False]])
        edges = np.diff(open_.astype(np.int8))
        starts, stops = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        classes = np.ceil(np.log2(np.maximum(stops - starts, 1)) * 2)
        for c in np.unique(classes):
            rows = np.flatnonzero(classes == c)
            size = stops[rows] - starts[rows]
            for part in np.array_split(np.arange(len(rows)), 1 + int(size.sum()) // 200_000):
                first, length = starts[rows[part]], size[part]
                state, back = np.full((len(part), self.LABELS), -np.inf), []
                state[:, 0] = 0
                for t in range(int(length.max())):
                    ways = state[:, :, None] + self.follow
                    there = (t < length)[:, None]
                    back.append(np.where(there, ways.argmax(1), np.arange(self.LABELS)).astype(np.int8))
                    at = np.minimum(first + t, len(scores) - 1)
                    state = np.where(there, ways.max(1) + scores[at], state)
                label = (state + self.follow[:, 0]).argmax(1)
                for t in range(int(length.max()) - 1, -1, -1):
                    there = t < length
                    best[(first + t)[there]] = label[there]
                    label = back[t][np.arange(len(part)), label]
        return best

    def marginals(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
        """Chances of labels and of neighbouring pairs in one chain between two edges, and the
        logarithm of the sum over all labellings."""
        top = scores.max(1)
        local, follow = np.exp(scores - top[:, None]), np.exp(self.follow)
        ahead, back, total = [np.eye(self.LABELS)[0]], [follow[:, 0]], top.sum()
        for row in local:
            state = (ahead[-1] @ follow) * row
            total += np.log(state.sum())
            ahead.append(state / state.sum())
        for row in local[::-1]:
            state = follow @ (row * back[-1])
            back.append(state / state.sum())
        back = back[::-1]
        total += np.log(ahead[-1] @ follow[:, 0])
        both = np.array(ahead) * np.array(back)
        pairs = np.zeros_like(follow)
        for t, row in enumerate(local):
            pair = ahead[t][:, None] * follow * (row * back[t + 1])
            pairs += pair / pair.sum()
        pairs[:, 0] += both[-1] / both[-1].sum()
        return both[1:] / both[1:].sum(1, keepdims=True), pairs, float(total)

    def fit(self, documents: list[list[bytes]], labels: list[np.ndarray], rounds: int = 150, rate: float = 0.1,
            shrink: float = 0.05) -> ShapeField:
        """Maximise the likelihood of the labels with a penalty on large weights (Adam steps)."""
        names = dict.fromkeys(f for words in documents for word in words for f in shape_features(word))
        self.features = {name: i for i, name in enumerate(names, 1)}
        self.weights = np.zeros((3, len(names) + 1, self.LABELS))
        hot = np.zeros((sum(map(len, documents)) + len(documents) + 1, len(names) + 1))
        at, chains = 1, []
        hot[0, 0] = 1
        for words in documents:
            chains.append(slice(at, at + len(words)))
            for word in words:
                hot[at, self._ids(word)] = 1
                at += 1
            hot[at, 0] = 1
            at += 1
        places = [np.roll(hot, 1, 0), hot, np.roll(hot, -1, 0)]
        values = [self.weights, self.follow]
        mean, square = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
        for step in range(1, rounds + 1):
            scores = sum(place @ w for place, w in zip(places, self.weights))
            error, pairs = np.zeros_like(scores), np.zeros_like(self.follow)
            for chain, truth in zip(chains, labels):
                chance, expected, _ = self.marginals(scores[chain])
                error[chain] = np.eye(self.LABELS)[truth] - chance
                np.add.at(pairs, (np.concatenate([[0], truth]), np.concatenate([truth, [0]])), 1)
                pairs -= expected
            for value, g, m, s in zip(values, [np.stack([place.T @ error for place in places]), pairs], mean, square):
                g = g - shrink * value
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                value += rate * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-8)
        self.forget()
        return self


def fit_examples(lines: Iterable[str]) -> ShapeField:
    """Learn from lines in which personal data is marked as ``{kind:value}``."""
    documents, labels = [], []
    for line in lines:
        spans, text, at = [], "", 0
        for match in MARKED.finditer(line):
            text += line[at:match.start()]
            spans.append((KINDS.index(match[1]), len(text), len(text) + len(match[2])))
            text, at = text + match[2], match.end()
        words, starts, ends = word_shapes(text + line[at:])
        truth = np.zeros(len(words), np.int64)
        for kind, start, end in spans:
            inside = np.flatnonzero((starts < end) & (ends > start))
            truth[inside] = 2 * kind + 2
            truth[inside[0]] = 2 * kind + 1
        if words:
            documents.append(words)
            labels.append(truth)
    return ShapeField().fit(documents, labels)


def example_lines() -> list[str]:
    """The labelled lines that come with the package; all of their data is invented."""
    return (resources.files(__package__) / "personal_examples.txt").read_text("utf-8").splitlines()


def field_spans(field: ShapeField, texts: list[str]) -> list[list[tuple[int, int, int]]]:
    """(kind, start, end) of what the field finds in each text, without outer marks."""
    shaped = [word_shapes(text) for text in texts]
    best = field.labels([words for words, _, _ in shaped])
    found, before = [], 1
    for text, (words, starts, ends) in zip(texts, shaped):
        own, spans = best[before:before + len(words)], []
        hits = np.flatnonzero(own)
        new = (np.diff(hits, prepend=-2) > 1) | (own[hits] % 2 == 1) | (np.diff((own[hits] - 1) // 2, prepend=-1) != 0)
        for _, group in groupby(zip(np.cumsum(new).tolist(), hits.tolist()), key=lambda x: x[0]):
            run = [at for _, at in group]
            start, end = int(starts[run[0]]), int(ends[run[-1]])
            while start < end and not (text[start].isalnum() or text[start] in "+("):
                start += 1
            while start < end and not text[end - 1].isalnum():
                end -= 1
            if start < end:
                spans.append(((int(own[run[0]]) - 1) // 2, start, end))
        found.append(spans)
        before += len(words) + 1
    return found


def span_names(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for kind, start, end in sorted(spans))


def find_personal_data(docs: DataFrame, field: ShapeField) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, base and spans.

    Both are strings of ``kind:start:end`` in characters, ordered by kind (email, ip, card, phone)
    and start: ``base`` holds what the patterns find, ``spans`` that and what the field adds beside
    it.  A missing or empty text has neither.  Texts are read whole, in pieces of bounded size, and
    repeated rows are judged alike; other columns are ignored.
    """
    ship_package(docs.sparkSession)

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, base, all_spans = batch["text"].tolist(), [], []
            for start, stop in slices(texts):
                for text, added in zip(texts[start:stop], field_spans(field, texts[start:stop])):
                    sure = pattern_spans(text)
                    base.append(span_names(sure))
                    all_spans.append(span_names(sure + [x for x in added if all(x[2] <= s or x[1] >= e for _, s, e in sure)]))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "base": base, "spans": all_spans})

    # Ids travel as text, which keeps missing and very large ones as they are.
    rows = docs.select(F.col("doc_id").cast("string"), F.coalesce("text", F.lit("")).alias("text"))
    return (rows.mapInPandas(find, "doc_id string, base string, spans string")
            .withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType)))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """The personal data of every document: how much the patterns find of each kind, a checksum of
    where, and all spans."""
    found = find_personal_data(read_table(spark, data_dir, "documents"), fit_examples(example_lines()))
    counts = [F.regexp_count("base", F.lit(f"{kind}:")).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2("base", 256).alias("base_sha256"), "spans")
