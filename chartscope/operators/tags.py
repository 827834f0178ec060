"""Tag occurrences of chart rows and their counts per page, area and bucket.

Every tag occurrence counts 1: a track counts again in each area and page, and chart
position has no weight.  All counts are hash aggregates that combine map-side first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartscope.config import PLACEHOLDER_TAG
from chartscope.functions.text import normalize_tag, strip_ws
from chartscope.operators.vocabulary import keep_vocabulary_terms


def tag_occurrences(enriched: DataFrame) -> DataFrame:
    """One row per element of each chart row's tag list, with its normalised form."""
    exploded = enriched.select("entity", "page", "pos",
                               F.posexplode("tags").alias("tag_pos0", "tag"))
    return exploded.select("entity", "page", "pos",
                           (F.col("tag_pos0") + 1).cast("int").alias("tag_pos"),
                           "tag", normalize_tag(F.col("tag")).alias("norm"))


def page_tag_counts(occurrences: DataFrame) -> DataFrame:
    """Raw tag occurrences per area and page; tags compare exactly.

    The tags of a page come from tracks all over the catalog join, so counting them there would
    keep nearly every occurrence in memory.  They are brought together by page first.  The number
    of partitions is given, as adaptive execution would join small ones by their compressed size,
    of which the counts take many times as much memory.
    """
    partitions = int(occurrences.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (occurrences.select("entity", "page", "tag").repartition(partitions, "entity", "page")
            .groupBy("entity", "page", "tag").agg(F.count("*").alias("n")))


def attach_bucket(enriched: DataFrame, buckets: DataFrame) -> DataFrame:
    """Credit each chart row to its area's bucket; rows of unbucketed areas are dropped."""
    return (enriched.join(buckets.select("entity", "bucket"), "entity")
            .select("entity", "page", "pos", "bucket", "tags"))


def bucket_tag_counts(page_counts: DataFrame, buckets: DataFrame) -> DataFrame:
    """Raw tag occurrences per bucket."""
    joined = page_counts.join(buckets.select("entity", "bucket"), "entity")
    return joined.groupBy("bucket", "tag").agg(F.sum("n").alias("n"))


def merge_tag_variants(counts: DataFrame) -> DataFrame:
    """Sum the counts of spellings that normalise alike, per bucket."""
    return (counts.groupBy("bucket", normalize_tag(F.col("tag")).alias("norm"))
            .agg(F.sum("n").alias("n")))


def entity_genre_counts(occurrences: DataFrame, vocab: DataFrame) -> DataFrame:
    """Genre occurrences per area: occurrences whose normalised tag is a vocabulary term."""
    genres = keep_vocabulary_terms(occurrences.select("entity", "norm"), vocab)
    return genres.groupBy("entity", "genre").agg(F.count("*").alias("n"))


def unmatched_tag_frequency(occurrences: DataFrame, vocab: DataFrame) -> DataFrame:
    """Normalised tags that match no term, with occurrences and distinct areas."""
    terms = vocab.select(F.col("genre").alias("norm"))
    other = occurrences.join(terms, "norm", "left_anti")
    return other.groupBy("norm").agg(F.count("*").alias("n"),
                                     F.countDistinct("entity").alias("entities"))


def tag_spelling_variants(occurrences: DataFrame, vocab: DataFrame) -> DataFrame:
    """For every matched genre, its raw spellings and their occurrences."""
    matched = keep_vocabulary_terms(occurrences.select("tag", "norm"), vocab)
    return matched.groupBy("genre", "tag").agg(F.count("*").alias("n"))


def vocabulary_coverage(occurrences: DataFrame, buckets: DataFrame, vocab: DataFrame) -> DataFrame:
    """Per bucket: all occurrences, vocabulary matches, placeholders and their coverage."""
    terms = vocab.select(F.col("genre").alias("norm"), F.lit(True).alias("_term"))
    flagged = (occurrences.select("entity", "tag", "norm")
               .join(buckets.select("entity", "bucket"), "entity")
               .join(terms, "norm", "left"))
    per_bucket = flagged.groupBy("bucket").agg(
        F.count("*").alias("occurrences"),
        F.count("_term").alias("matched"),
        F.count(F.when(F.col("tag") == PLACEHOLDER_TAG, 1)).alias("placeholder"))
    return per_bucket.withColumn("coverage", F.col("matched") / F.col("occurrences"))


def genre_leading_artists(enriched: DataFrame, vocab: DataFrame, k: int = 3) -> DataFrame:
    """Each genre's ``k`` artists with the most chart rows, with the areas that chart them.

    Two spellings of a genre on one row count once.  ``pct`` is the share of all chart rows
    with the genre; rows without an artist count there but rank nobody.
    """
    norms = F.array_distinct(F.transform("tags", normalize_tag))
    rows = keep_vocabulary_terms(enriched.select("entity", "artist", F.explode(norms).alias("norm")), vocab)
    per_area = rows.groupBy("genre", "artist", "entity").agg(F.count("*").alias("n"))
    per_artist = per_area.groupBy("genre", "artist").agg(F.sum("n").alias("n"), F.count("*").alias("entities"))
    totals = per_artist.groupBy("genre").agg(F.sum("n").alias("total"))
    order = Window.partitionBy("genre").orderBy(F.col("n").desc(), F.col("artist"))
    leading = (per_artist.where(F.col("artist").isNotNull())
               .withColumn("rnk", F.row_number().over(order).cast("int")).where(F.col("rnk") <= k))
    return leading.join(totals, "genre").select(
        "genre", "rnk", "artist", "n", "entities", (F.col("n").cast("double") * 100 / F.col("total")).alias("pct"))


def genre_happiness(catalog: DataFrame, vocab: DataFrame, happy: tuple[str, ...] = ("happy",),
                    sad: tuple[str, ...] = ("sad", "emotional")) -> DataFrame:
    """Per genre, the happy share of its tracks tagged happy or sad: genre, happy, sad, happiness.

    A track can be both.  Genres without such a track are left out.
    """
    norms = F.array_distinct(F.transform("tags", normalize_tag))
    moods = F.transform(norms, strip_ws)
    tagged = catalog.where(F.col("lookup_id").isNotNull()).select(
        F.explode(norms).alias("norm"),
        F.arrays_overlap(moods, F.array(*map(F.lit, happy))).cast("int").alias("is_happy"),
        F.arrays_overlap(moods, F.array(*map(F.lit, sad))).cast("int").alias("is_sad"))
    counts = (keep_vocabulary_terms(tagged.where("is_happy + is_sad > 0"), vocab).groupBy("genre")
              .agg(F.sum("is_happy").alias("happy"), F.sum("is_sad").alias("sad")))
    return counts.withColumn("happiness", F.col("happy") / (F.col("happy") + F.col("sad")))
