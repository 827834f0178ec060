"""Tags that miss the vocabulary by a slip of spelling.

Two words that are one edit apart share a key if both also give the words that remain when any
one character is left out.  Joining on these keys finds all such pairs without comparing every
tag with every term; the few pairs found are then checked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartscope.functions.text import normalize_tag, strip_ws


def _without(word: Column, at: Column) -> Column:
    return F.concat(F.substring(word, F.lit(1), at - 1), F.substring(word, at + 1, F.length(word)))


def deletion_keys(word: Column) -> Column:
    """The word and everything that is left of it without one character."""
    places = F.when(F.length(word) > 0, F.sequence(F.lit(1), F.length(word))).otherwise(F.array().cast("array<int>"))
    return F.array_distinct(F.concat(F.array(word), F.transform(places, lambda at: _without(word, at))))


def one_edit_apart(a: Column, b: Column) -> Column:
    """Whether one inserted, deleted or replaced character, or two swapped neighbours, make b of a."""
    def swapped(at: Column) -> Column:
        return b == F.concat(F.substring(a, F.lit(1), at - 1), F.reverse(F.substring(a, at, F.lit(2))),
                             F.substring(a, at + 2, F.length(a)))

    swaps = (F.length(a) == F.length(b)) & (F.length(a) > 1) & F.exists(
        F.sequence(F.lit(1), F.greatest(F.length(a) - 1, F.lit(1))), swapped)
    return (a != b) & ((F.levenshtein(a, b) == 1) | swaps)


def nearest_terms(words: DataFrame, vocab: DataFrame) -> DataFrame:
    """The term that each of ``words`` (word) means: word, genre, edits.

    A word that is a term means itself; any other means the only term one edit away, if there is
    exactly one.
    """
    words, terms = words.select("word").distinct(), vocab.select("genre").distinct()
    same = words.join(terms, F.col("word") == F.col("genre")).withColumn("edits", F.lit(0))
    # Words that are longer than any term by two characters have no neighbour.
    longest = terms.select(F.coalesce(F.max(F.length("genre")), F.lit(0))).scalar()
    other = (words.join(terms.withColumnRenamed("genre", "word"), "word", "left_anti")
             .where(F.length("word") <= longest + 1))
    pairs = (other.withColumn("key", F.explode(deletion_keys(F.col("word"))))
             .join(terms.withColumn("key", F.explode(deletion_keys(F.col("genre")))), "key")
             .select("word", "genre").distinct().where(one_edit_apart(F.col("word"), F.col("genre"))))
    single = (pairs.groupBy("word").agg(F.min("genre").alias("genre"), F.count("*").alias("terms"))
              .where("terms = 1").select("word", "genre", F.lit(1).alias("edits")))
    return same.unionByName(single)


def tag_meanings(norms: DataFrame, vocab: DataFrame) -> DataFrame:
    """The genres that normalised tags outside the vocabulary mean: norm, genre, edits.

    A tag may join several genres by '/'.  Where two of its parts lead to one genre, the smaller
    number of edits counts.
    """
    other = norms.select("norm").distinct().join(vocab.select(F.col("genre").alias("norm")), "norm", "left_anti")
    parts = (other.select("norm", F.explode(F.split(normalize_tag(F.col("norm")), "/")).alias("part"))
             .select("norm", strip_ws(F.col("part")).alias("word")).where(F.length("word") > 0))
    return (parts.join(nearest_terms(parts, vocab), "word").groupBy("norm", "genre")
            .agg(F.min("edits").alias("edits")))


def recovered_tag_genres(occurrences: DataFrame, vocab: DataFrame) -> DataFrame:
    """``tag_meanings`` of all tags heard, with how often each is: norm, genre, edits, n."""
    heard = occurrences.groupBy("norm").agg(F.count("*").alias("n"))
    return tag_meanings(heard, vocab).join(heard, "norm").select("norm", "genre", "edits", "n")
