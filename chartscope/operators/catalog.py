"""Track lookup log: a catalog of tag lists per request key, and the chart enrichment.

A request key is a track id when the chart row has one, otherwise the exact artist and
title.  Hit tracks are looked up again and again; as in the chart log, the winning
response per key is chosen with a partially aggregated ``max_by``.  Enrichment is one
equi-join on the three key columns, null-safe, because a join on ``id OR (artist, title)``
would plan as a nested loop.  The catalog is unique per key, so a join never multiplies chart rows; adaptive
execution broadcasts it when it is small at run time and splits skewed id partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartscope.sources.lookup_log import parse_track_lookups, request_key_columns, tags_or_placeholder

KEY = ["item_id", "artist", "title"]


def _keyed_lookups(lookups: DataFrame, reasons: bool = False, parsed: bool = False) -> DataFrame:
    parsed = lookups if parsed else parse_track_lookups(lookups, reasons=reasons)
    keys = request_key_columns(F.col("mbid"), F.col("artist"), F.col("title"))
    extra = ["reason"] if reasons else []
    return parsed.select(*keys, "lookup_id", "fetched_at", "status", "usable", "tags", *extra,
                         F.col("mbid").alias("raw_mbid"), F.col("artist").alias("raw_artist"),
                         F.col("title").alias("raw_title"))


def item_tag_lists(lookups: DataFrame) -> DataFrame:
    """Every distinct lookup with its ordered tag names, or the placeholder when unusable."""
    parsed = parse_track_lookups(lookups)
    return (parsed.select("lookup_id", tags_or_placeholder(F.col("tags")).alias("tags"))
            .dropDuplicates(["lookup_id"]))


def item_tags(lookups: DataFrame, parsed: bool = False) -> DataFrame:
    """The catalog: per request key, the tags of the latest usable response (ties to the
    larger lookup_id), or the placeholder with a null lookup_id.

    ``parsed=True`` accepts the output of ``parse_track_lookups`` instead of raw lookups.
    """
    keyed = _keyed_lookups(lookups, parsed=parsed)
    order = F.when(F.col("usable"), F.struct("fetched_at", "lookup_id"))
    best = (keyed.groupBy(*KEY)
            .agg(F.max_by(F.struct("lookup_id", "tags"), order).alias("w")))
    return best.select(*KEY, tags_or_placeholder(F.col("w.tags")).alias("tags"),
                       F.col("w.lookup_id").alias("lookup_id"))


def quarantine_track_lookups(lookups: DataFrame, parsed: bool = False) -> DataFrame:
    """Every lookup whose response gives no usable tags, once per lookup_id, with the reason.

    ``parsed=True`` accepts ``parse_track_lookups(lookups, reasons=True)``.
    """
    parsed = (lookups if parsed else parse_track_lookups(lookups, reasons=True)).where(~F.col("usable"))
    return (parsed.select("lookup_id", "mbid", "artist", "title", "status", "fetched_at", "reason")
            .dropDuplicates(["lookup_id"]))


def lookup_outcomes(lookups: DataFrame) -> DataFrame:
    """Lookups and distinct request keys per outcome ('usable' or the failure reason)."""
    keyed = _keyed_lookups(lookups, reasons=True)
    outcome = F.coalesce(F.col("reason"), F.lit("usable"))
    return (keyed.groupBy(outcome.alias("outcome"))
            .agg(F.countDistinct("lookup_id").alias("lookups"),
                 F.countDistinct(F.struct(*KEY)).alias("keys")))


def lookup_attempts(lookups: DataFrame) -> DataFrame:
    """Per request key: distinct lookup_ids tried, and whether one of them is usable."""
    return (_keyed_lookups(lookups).groupBy(*KEY)
            .agg(F.countDistinct("lookup_id").alias("attempts"), F.max("usable").alias("done")))


def _id_catalog(catalog: DataFrame) -> DataFrame:
    return catalog.where(F.col("item_id").isNotNull()).select("item_id", "tags")


def _name_catalog(catalog: DataFrame) -> DataFrame:
    return catalog.where(F.col("item_id").isNull()).select("artist", "title", "tags")


def lookup_by_id(rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Chart rows with an id, with the tags of that id (null when never looked up)."""
    with_id = rows.where(F.col("item_id") != "")
    return (with_id.join(_id_catalog(catalog), "item_id", "left")
            .select("entity", "page", "pos", "item_id", "tags"))


def lookup_by_name(rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Chart rows without an id, with the tags of their exact artist and title.

    A missing artist or title matches a lookup that was made without one, as that lookup
    is the request the row asked for.
    """
    no_id = rows.where(F.col("item_id") == "")
    cat = _name_catalog(catalog).select(F.col("artist").alias("_artist"), F.col("title").alias("_title"), "tags")
    cond = no_id["artist"].eqNullSafe(cat["_artist"]) & no_id["title"].eqNullSafe(cat["_title"])
    return (no_id.join(cat, cond, "left")
            .select("entity", "page", "pos", "artist", "title", "tags"))


def join_catalog(keyed: DataFrame, catalog: DataFrame, how: str = "left") -> DataFrame:
    """Join rows that carry a request key (item_id, artist, title) to the catalog's tags.

    A key is (id, null, null) or (null, artist, title) on both sides, so one null-safe
    equi-join on all three columns matches ids with ids and names with names, never across.
    """
    cat = catalog.select(*[F.col(c).alias(f"_cat_{c}") for c in KEY], F.col("tags").alias("_tags"))
    cond = [keyed[c].eqNullSafe(cat[f"_cat_{c}"]) for c in KEY]
    joined = keyed.join(cat, cond[0] & cond[1] & cond[2], how)
    return joined.drop(*[f"_cat_{c}" for c in KEY])


def enrich_with_tags(rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Exactly one output row per chart row, with its tags or the placeholder.

    A failed id lookup never falls back to the name; extra columns of ``rows`` are kept.
    """
    keyed = rows.select(*[F.col(c).alias(f"_row_{c}") for c in rows.columns],
                        *request_key_of_chart_row()[1:])
    joined = join_catalog(keyed, catalog)
    return joined.select(*[F.col(f"_row_{c}").alias(c) for c in rows.columns],
                         tags_or_placeholder(F.col("_tags")).alias("tags"))


def request_key_of_chart_row() -> list:
    """Columns kind, item_id, artist, title of the request key of a chart row."""
    has_id = F.col("item_id") != ""
    return [F.when(has_id, "id").otherwise("name").alias("kind"),
            F.when(has_id, F.col("item_id")).alias("item_id"),
            F.when(~has_id, F.col("artist")).alias("artist"),
            F.when(~has_id, F.col("title")).alias("title")]

