"""Decode the chart page log: validity, failure reason and the track array of each fetch.

A body is parsed once with a narrow schema that holds only the fields the study reads.
The failure reason needs further parsing, but only for the failed fetches: the reason is a
CASE expression whose branches run only when a body is not valid.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartscope.functions.text import is_blank, strip_ws

CHART_BODY_SCHEMA = "array<struct<tracks: struct<track: array<variant>>>>"


def parse_body(body: Column, schema: str) -> Column:
    """A body as the only element of a JSON array of ``schema``; null if it isn't strict JSON.

    The brackets make text after the JSON value an error.  The parsed value is named inside
    ``transform``, as an expression that is written twice may also run twice.
    """
    parsed = F.from_json(F.concat(F.lit("["), body, F.lit("]")), schema, {"allowSingleQuotes": "false"})
    return F.transform(F.array(parsed), lambda values: F.when(F.size(values) == 1, values[0]))[0]


def page_key_entity(entity: Column) -> Column:
    """The area of a page key: the requested name, lower-cased, outer white space removed."""
    return F.lower(strip_ws(entity))


def chart_tracks(body: Column) -> Column:
    """The track array of a valid body, else null; an element that is no object has no fields."""
    text = lambda track, path: F.try_variant_get(track, path, "string")
    return F.transform(parse_body(body, CHART_BODY_SCHEMA)["tracks"]["track"], lambda track: F.struct(
        text(track, "$.name").alias("name"), text(track, "$.mbid").alias("mbid"),
        F.struct(text(track, "$.artist.name").alias("name")).alias("artist")))


def chart_failure_reason(body: Column) -> Column:
    """Why a body that has no track array cannot be used."""
    return (F.when(is_blank(body), "empty")
            .when(parse_body(body, "array<variant>").isNull(), "not_json")
            .when(F.array_contains(F.json_object_keys(body), "error"), "error")
            .otherwise("no_tracks"))


def parse_chart_pages(pages: DataFrame, reasons: bool = False) -> DataFrame:
    """Add ``tracks`` (null unless valid), ``valid`` and, if asked, ``reason``."""
    parsed = pages.withColumn("tracks", chart_tracks(F.col("body")))
    parsed = parsed.withColumn("valid", F.col("tracks").isNotNull())
    if reasons:
        parsed = parsed.withColumn(
            "reason", F.when(~F.col("valid"), chart_failure_reason(F.col("body"))))
    return parsed
