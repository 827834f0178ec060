"""Decode the track lookup log: request key, usable tag list and failure reason.

The body is parsed once with a schema that keeps ``track.toptags.tag`` as a variant, which
knows the type of every part.  A single tag object in place of the list is therefore told apart
from a list, and elements without a ``name`` that is a string are skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartscope.config import PLACEHOLDER_TAG
from chartscope.functions.text import is_blank, remove_quotes
from chartscope.sources.chart_log import parse_body

_LOOKUP_BODY_SCHEMA = "array<struct<track: struct<toptags: struct<tag: variant>>>>"


def request_key_columns(mbid: Column, artist: Column, title: Column) -> list[Column]:
    """Columns item_id, artist, title of a request key.

    A non-empty id (quotes removed) is the key; otherwise the artist and title as stored.
    """
    clean = remove_quotes(mbid)
    has_id = clean.isNotNull() & (clean != "")
    return [F.when(has_id, clean).alias("item_id"),
            F.when(~has_id, artist).alias("artist"),
            F.when(~has_id, title).alias("title")]


def parse_track_lookups(lookups: DataFrame, reasons: bool = False) -> DataFrame:
    """Add ``tags`` (null unless usable), ``usable`` and, if asked, ``reason``."""
    track = parse_body(F.col("body"), _LOOKUP_BODY_SCHEMA)["track"]
    tag = F.col("_track")["toptags"]["tag"]
    parsed = lookups.withColumn("_track", track)
    is_list = F.schema_of_variant(tag).startswith("ARRAY")
    named = F.filter(F.try_variant_get(tag, "$", "array<variant>"), lambda element: F.schema_of_variant(
        F.try_variant_get(element, "$.name", "variant")) == "STRING")
    names = F.transform(named, lambda element: F.try_variant_get(element, "$.name", "string"))
    parsed = parsed.withColumn("_names", F.when(is_list, names))
    usable = F.coalesce(F.size("_names") > 0, F.lit(False))
    parsed = parsed.withColumn("usable", usable)
    parsed = parsed.withColumn("tags", F.when(F.col("usable"), F.col("_names")))
    if reasons:
        body = F.col("body")
        reason = (F.when(is_blank(body), "empty")
                  .when(parse_body(body, "array<variant>").isNull(), "not_json")
                  .when(F.array_contains(F.json_object_keys(body), "error"), "error")
                  .when(F.col("_track").isNull(), "no_track")
                  .when(tag.isNull() | (F.schema_of_variant(tag) == "VOID"), "no_toptags")
                  .when(~is_list, "bad_tags")
                  .otherwise("no_tags"))
        parsed = parsed.withColumn("reason", F.when(~F.col("usable"), reason))
    return parsed.drop("_track", "_names")


def tags_or_placeholder(tags: Column) -> Column:
    """The tag list, or the one-element placeholder list when there is none."""
    return F.coalesce(tags, F.array(F.lit(PLACEHOLDER_TAG)))
