"""Genre counts at every level of the study, from the world down to one area, in one pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartscope.config import MAX_PAGES
from chartscope.functions.text import normalize_tag
from chartscope.operators.catalog import KEY, join_catalog, request_key_of_chart_row
from chartscope.operators.charts import limit_chart_pages
from chartscope.operators.tiers import tier_of
from chartscope.operators.vocabulary import keep_vocabulary_terms

UNITS = ["tier", "bucket", "entity"]
LEVELS = ["all", "tier", "bucket", "area"]


def genre_counts_by_level(rows: DataFrame, buckets: DataFrame, catalog: DataFrame, vocab: DataFrame,
                          max_pages: int = MAX_PAGES) -> DataFrame:
    """level, tier, bucket, entity, genre, n and tracks, for every unit with the genre.

    ``n`` counts occurrences of the genre's tag, ``tracks`` the different tracks that carry it.
    Grouping sets add up all levels at once, first by track: what is then left to count are rows,
    so no level needs a distinct count of its own.
    """
    areas = buckets.select("entity", "bucket", tier_of(F.col("bucket")).alias("tier"))
    charted = (limit_chart_pages(rows, max_pages).select("entity", *request_key_of_chart_row()[1:])
               .groupBy("entity", *KEY).agg(F.count("*").alias("rows")))
    tagged = join_catalog(charted.join(areas, "entity"), catalog, "inner")
    norms = tagged.select(*UNITS, *KEY, "rows", F.explode("_tags").alias("tag")).withColumn("norm", normalize_tag(F.col("tag")))
    heard = keep_vocabulary_terms(norms, vocab)
    sets = [[F.col(name) for name in (*UNITS[:depth], "genre", *KEY)] for depth in range(len(LEVELS))]
    by_track = (heard.groupingSets(sets, *UNITS, "genre", *KEY)
                .agg(F.sum("rows").alias("n"), *(F.grouping(unit).alias(f"no_{unit}") for unit in UNITS)))
    depth = sum(1 - F.col(f"no_{unit}") for unit in UNITS).cast("int")
    level = F.element_at(F.array(*map(F.lit, LEVELS)), depth + 1)
    return (by_track.groupBy(level.alias("level"), *UNITS, "genre")
            .agg(F.sum("n").alias("n"), F.count("*").alias("tracks")))
