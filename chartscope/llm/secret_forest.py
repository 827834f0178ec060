"""Find secrets in texts and let a random forest remove the false positives.

Candidates are long unbroken strings, and strings of any length after a credential's name.  A
forest trained on labelled findings judges each by its length, the changes between kinds of
characters, how much of it is made of words from the texts and of common letter triples, where the
text comes from and which words stand beside it.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartscope.llm.corpus import stored

LEAST_LENGTH = 16
WORD = r"([^\s\"'=:|]++)([\s\"'=:|]*+)"  # a word and what stands between it and the next
CREDENTIAL_NAMES = r"(?i)(token|secret|passw|pwd|credential|auth|api.?key|access.?key|private)"
FEATURES = ["length", "changes", "digits", "distinct", "words", "triples", "path_depth", "path_test",
            "named", "assigned", "before_triples", "after_triples"]


def findings(docs: DataFrame, path: str) -> DataFrame:
    """Per candidate in ``docs`` (doc_id, text and a column named ``path``): doc_id, path,
    before, link, candidate and after.  A missing text has none.

    Every word can be a candidate and a neighbour of others at once.
    """
    words = docs.select("doc_id", F.col(path).alias("path"),
                        F.regexp_extract_all("text", F.lit(WORD), F.lit(0)).alias("words"))
    beside = F.transform("words", lambda word, i: F.struct(
        F.coalesce(F.get("words", i - 1), F.lit("")).alias("before"), word.alias("candidate"),
        F.coalesce(F.get("words", i + 1), F.lit("")).alias("after")))
    chosen = lambda x: (F.length(x["candidate"]) >= LEAST_LENGTH) | F.rlike(x["before"], F.lit(CREDENTIAL_NAMES))
    part = lambda name, k: F.regexp_extract(F.col("found")[name], WORD, k)
    # The outer form keeps the optimizer from building the list a second time to filter rows.
    return (words.select("doc_id", "path", F.explode_outer(F.filter(beside, chosen)).alias("found"))
            .where("found is not null")
            .select("doc_id", "path", part("before", 1).alias("before"), part("before", 2).alias("link"),
                    part("candidate", 1).alias("candidate"), part("after", 1).alias("after"))
            .where((F.length("candidate") >= LEAST_LENGTH) | F.rlike("before", F.lit(CREDENTIAL_NAMES))))


def _triples(text: Column) -> Column:
    """All runs of three characters, in one pass over the text however long it is."""
    return F.regexp_extract_all(F.lower(text), F.lit("(?s)(?=(.{3}))"), F.lit(1))


def _parts(text: Column) -> Column:
    """The words that a name is made of, as in load_user or getUserName."""
    return F.transform(F.regexp_extract_all(text, F.lit(r"\p{Lu}?\p{Ll}{2,}"), F.lit(0)), F.lower)


def dictionary(found: DataFrame, most: int = 1000) -> list[str]:
    """The most frequent words beside all candidates of a corpus."""
    words = found.select(F.explode(F.array("before", "after")).alias("text")).select(F.explode(_parts(F.col("text"))).alias("word"))
    ranked = words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(most)
    return [row["word"] for row in ranked.collect()]


def common_triples(labelled: DataFrame, most: int = 400) -> list[str]:
    """The most frequent letter triples in the words beside labelled findings."""
    words = labelled.select(F.explode(F.array("before", "after")).alias("word"))
    ranked = (words.select(F.explode(_triples(F.col("word"))).alias("triple")).where(r"triple rlike '^\\p{L}{3}$'")
              .groupBy("triple").count().orderBy(F.desc("count"), "triple").limit(most))
    return [row["triple"] for row in ranked.collect()]


def with_features(found: DataFrame, triples: list[str], words: list[str]) -> DataFrame:
    listed = F.lit(f" {' '.join(words)} ")
    covered = lambda text: F.aggregate(_parts(text), F.lit(0), lambda total, word: total + F.when(
        F.contains(listed, F.concat(F.lit(" "), word, F.lit(" "))), F.length(word)).otherwise(0))
    known = F.lit(" ".join(triples))  # a triple has no blank, so it matches only as a whole
    share = lambda text: (F.size(F.filter(_triples(text), lambda triple: F.contains(known, triple)))
                          / F.greatest(F.length(text) - 2, F.lit(1)))
    text, size = F.col("candidate"), F.length("candidate")
    path = F.coalesce("path", F.lit(""))
    return found.withColumns({
        "length": size,
        "changes": F.regexp_count(text, F.lit(r"\d(?=\D)|\p{Lu}(?=\P{Lu})|\p{Ll}(?=\P{Ll})")) / size,
        "digits": F.regexp_count(text, F.lit(r"\d")) / size,
        "distinct": F.size(F.array_distinct(F.split(text, ""))) / size,
        "words": covered(text) / size,
        "triples": share(text),
        "path_depth": F.size(F.split(path, "/")),
        "path_test": F.rlike(path, F.lit("(?i)test|example|sample|doc")).cast("int"),
        "named": F.rlike("before", F.lit(CREDENTIAL_NAMES)).cast("int"),
        "assigned": F.rlike("link", F.lit("[=:]")).cast("int"),
        "before_triples": share(F.col("before")), "after_triples": share(F.col("after"))})


def fit_forest(labelled: DataFrame, triples: list[str], words: list[str], most: int = 20_000, seed: int = 1) -> PipelineModel:
    """Train on about ``most`` labelled findings at most (columns of ``findings`` and secret,
    0 or 1), chosen by hash."""
    share = min(1.0, most / max(1, labelled.count()))
    chosen = labelled.where(F.pmod(F.xxhash64("candidate", "doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    return Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        RandomForestClassifier(labelCol="secret", numTrees=30, maxDepth=6, seed=seed),
    ]).fit(with_features(chosen, triples, words).withColumn("secret", F.col("secret").cast("double")))


def scan_secrets(docs: DataFrame, labelled: DataFrame, path: str = "source") -> DataFrame:
    """Per candidate in ``docs``: doc_id, candidate, score (0 to 1) and secret (score >= 0.5).

    Without any labelled finding nothing is known to be harmless, so every candidate counts.
    """
    found = stored(findings(docs, path), "findings")
    if labelled.select("secret").distinct().count() < 2:
        return found.select("doc_id", "candidate", F.lit(1.0).alias("score"), F.lit(True).alias("secret"))
    triples, words = common_triples(labelled), dictionary(found)
    judged = fit_forest(labelled, triples, words).transform(with_features(found, triples, words))
    score = vector_to_array("probability")[1]
    return judged.select("doc_id", "candidate", score.alias("score"), (score >= 0.5).alias("secret"))
