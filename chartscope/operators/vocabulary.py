"""The controlled genre vocabulary and the steps that match tags against it.

The vocabulary is a controlled list of a few hundred terms.  Joins against it carry no
broadcast hint: Spark broadcasts it after checking its size (from statistics when planning,
and again from the measured shuffle output under adaptive execution), and falls back to a
sort-merge join should a vocabulary ever be large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartscope.functions.text import normalize_tag, strip_ws


def vocabulary_terms(genre_lines: DataFrame) -> DataFrame:
    """Every cleaned term with its place in the raw list: line_no and piece position."""
    pieces = genre_lines.select(
        "line_no",
        F.posexplode(F.split(normalize_tag(F.col("line")), "/")).alias("piece", "raw"))
    terms = pieces.select("line_no", "piece", strip_ws(F.col("raw")).alias("genre"))
    return terms.where(F.length("genre") > 0)


def clean_genre_vocabulary(genre_lines: DataFrame) -> DataFrame:
    """Distinct clean terms: hyphens to spaces, lower case, split on '/', outer space removed."""
    return vocabulary_terms(genre_lines).select("genre").distinct()


def curated_vocabulary(genre_lines: DataFrame, extra: list[str], exclude: list[str]) -> DataFrame:
    """The clean terms with those of ``extra`` and without those of ``exclude``: genre, added.

    Entries of both lists are cleaned like lines of the genre list, so one may give several
    terms.  Only whole terms are excluded, also those that ``extra`` names.
    """
    spark = genre_lines.sparkSession

    def cleaned(entries: list[str]) -> DataFrame:
        return clean_genre_vocabulary(spark.createDataFrame(list(enumerate(entries)), "line_no long, line string"))

    listed = clean_genre_vocabulary(genre_lines).withColumn("added", F.lit(False))
    both = listed.unionByName(cleaned(extra).withColumn("added", F.lit(True)))
    return (both.groupBy("genre").agg(F.min("added").alias("added"))
            .join(cleaned(exclude), "genre", "left_anti"))


def vocabulary_order(genre_lines: DataFrame) -> DataFrame:
    """Each term with the position of its first appearance in the raw list."""
    return (vocabulary_terms(genre_lines).groupBy("genre")
            .agg(F.min(F.struct("line_no", "piece")).alias("first"))
            .select("genre", F.col("first.line_no").alias("first_line"),
                    F.col("first.piece").alias("first_piece")))


def keep_vocabulary_terms(counts: DataFrame, vocab: DataFrame, norm_col: str = "norm") -> DataFrame:
    """Keep rows whose normalised tag is a vocabulary term; the column becomes ``genre``.

    A semi join, so a term listed several times never multiplies counts.
    """
    terms = vocab.select(F.col("genre").alias(norm_col))
    kept = counts.join(terms, norm_col, "left_semi")
    return kept.withColumnRenamed(norm_col, "genre")


def fill_vocabulary(genre_counts: DataFrame, vocab: DataFrame, buckets: DataFrame) -> DataFrame:
    """Every vocabulary term in every existing bucket, with 0 where it was never seen.

    The bucket ids (at most k of them) arrive as one array from a scalar subquery and are
    exploded beside each term, so no join without a key is needed.
    """
    ids = buckets.select(F.sort_array(F.collect_set("bucket"))).scalar()
    grid = vocab.select(F.explode(ids).alias("bucket"), "genre")
    return (grid.join(genre_counts.select("bucket", "genre", "n"), ["bucket", "genre"], "left")
            .select("bucket", "genre", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))
