"""The study's main plan: genre occurrences per indicator bucket, then tier comparisons.

The plan cuts areas into buckets, keeps the first pages of their charts, looks up the tags
of every charted track and counts the tags that are vocabulary genres.  Chart rows are
first reduced to one row per (bucket, request key) with a row count, so a track charted in
many areas of a bucket is looked up once per bucket, and one catalog join (null-safe on the
three key columns) works on the reduced rows.  Tracks without tags carry the placeholder, which is never a genre, so inner
joins drop nothing that could count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartscope.config import BUCKETS, MAX_PAGES
from chartscope.functions.text import normalize_tag
from chartscope.operators.acquisition import item_request_plan
from chartscope.operators.catalog import join_catalog, request_key_of_chart_row
from chartscope.operators.charts import limit_chart_pages
from chartscope.operators.names import near_name_tags
from chartscope.operators.quality import linked_area_names
from chartscope.operators.ranking import bucket_entities, bucket_ranges
from chartscope.operators.spelling import tag_meanings
from chartscope.operators.vocabulary import keep_vocabulary_terms
from chartscope.session import materialize

PROFILE_COLUMNS = ["bucket", "lo", "hi", "genre", "n"]


def bucket_genre_counts(buckets: DataFrame, rows: DataFrame, catalog: DataFrame, vocab: DataFrame,
                        max_pages: int = MAX_PAGES, meanings: DataFrame | None = None) -> DataFrame:
    """Genre occurrences (bucket, genre, n) of the first ``max_pages`` chart pages.

    ``meanings`` (norm, genre) names the genres that further tags count for.
    """
    charted = limit_chart_pages(rows, max_pages).join(buckets.select("entity", "bucket"), "entity")
    keyed = (charted.select("bucket", *request_key_of_chart_row())
             .groupBy("bucket", "kind", "item_id", "artist", "title")
             .agg(F.count("*").alias("rows")))
    tagged = join_catalog(keyed, catalog, "inner")
    exploded = tagged.select("bucket", "rows", F.explode("_tags").alias("tag"))
    occurrences = exploded.select("bucket", "rows", normalize_tag(F.col("tag")).alias("norm"))
    genres = keep_vocabulary_terms(occurrences, vocab)
    if meanings is not None:
        genres = genres.unionByName(occurrences.join(meanings.select("norm", "genre"), "norm").drop("norm"))
    return genres.groupBy("bucket", "genre").agg(F.sum("rows").alias("n"))


def genre_profile(values: DataFrame, rows: DataFrame, catalog: DataFrame, vocab: DataFrame,
                  k: int = BUCKETS, max_pages: int = MAX_PAGES, sizing: str = "floor",
                  meanings: DataFrame | None = None) -> DataFrame:
    """Genre counts per bucket of areas ranked by ``values`` (entity, value).

    One row per (bucket, genre) with n > 0 and the bucket's value bounds; a bucket without
    genres gives one row with null genre and n.
    """
    buckets = bucket_entities(values, k=k, sizing=sizing)
    ranges = bucket_ranges(buckets).select("bucket", "lo", "hi")
    counts = bucket_genre_counts(buckets, rows, catalog, vocab, max_pages, meanings)
    return ranges.join(counts, "bucket", "left").select(*PROFILE_COLUMNS)


def recovered_profile(values: DataFrame, rows: DataFrame, catalog: DataFrame, lookups: DataFrame, vocab: DataFrame) -> DataFrame:
    """The genre profile with what differing spellings lose put back: PROFILE_COLUMNS and n_plain.

    Areas take the charts of the chart area that their reworded name means, tracks the tags that
    were looked up under a nearly equal name, and tags count for the genres that they misspell or
    join.  ``n_plain`` is the count without these repairs.
    """
    links = linked_area_names(values, rows).where(F.col("chart_entity").isNotNull())
    known = rows.withColumnRenamed("entity", "chart_entity").join(links, "chart_entity")
    near = materialize(near_name_tags(item_request_plan(rows), lookups).withColumn("item_id", F.lit(None).cast("string")))
    # Tracks with a near name have no tags of their own.
    by_name = catalog.join(near.select("artist", "title"), ["artist", "title"], "left_anti")
    tags = materialize(by_name.select("item_id", "artist", "title", "tags").unionByName(near.select("item_id", "artist", "title", "tags")))
    norms = tags.select(F.explode(F.transform("tags", normalize_tag)).alias("norm"))
    repaired = materialize(genre_profile(values, known, tags, vocab, meanings=materialize(tag_meanings(norms, vocab))))
    plain = genre_profile(values, rows, catalog, vocab).select("bucket", "genre", F.col("n").alias("n_plain"))
    return repaired.join(plain.where(F.col("genre").isNotNull()), ["bucket", "genre"], "left").select(
        *PROFILE_COLUMNS, F.when(F.col("genre").isNotNull(), F.coalesce("n_plain", F.lit(0))).alias("n_plain"))
