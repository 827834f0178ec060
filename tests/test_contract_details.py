"""Odd inputs whose right result is known beforehand.  All bodies and names are made up."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from chartscope.functions.text import normalize_tag, plain_decimal
from chartscope.operators.acquisition import page_request_urls
from chartscope.operators.analysis import genre_indicator_correlation
from chartscope.operators.graph import connected_components
from chartscope.sources.chart_log import parse_chart_pages
from chartscope.sources.lookup_log import parse_track_lookups

TRACK = {"name": "t", "mbid": "m", "artist": {"name": "a"}}
CHART_BODIES = [
    (json.dumps({"tracks": {"track": [TRACK, "x", 5]}}), [("t", "m", "a"), (None, None, None), (None, None, None)], None),
    (json.dumps({"tracks": {"track": []}}), [], None),
    ("{'tracks': {'track': []}}", None, "not_json"),
    ('{"tracks": {"track": []}} more', None, "not_json"),
    (json.dumps({"tracks": {"track": None}}), None, "no_tracks"),
    (json.dumps({"error": 6}), None, "error"),
    (" ", None, "empty"),
]


def test_chart_bodies(spark):
    df = spark.createDataFrame([(i, b[0]) for i, b in enumerate(CHART_BODIES)], "i int, body string")
    for row in parse_chart_pages(df, reasons=True).collect():
        _, tracks, reason = CHART_BODIES[row.i]
        got = None if row.tracks is None else [(t.name, t.mbid, t.artist.name) for t in row.tracks]
        assert (got, row.reason) == (tracks, reason)


def tag_body(tag) -> str:
    return json.dumps({"track": {"toptags": {"tag": tag}}})


LOOKUP_BODIES = [
    (tag_body(["x", {"name": "rock"}]), ["rock"], None),
    (tag_body([{"name": 5}, {"name": {"a": 1}}]), None, "no_tags"),
    (tag_body('[{"name": "rock"}]'), None, "bad_tags"),
    (tag_body({"name": "rock"}), None, "bad_tags"),
    (tag_body([]), None, "no_tags"),
    ('{"track":"{x"}', None, "no_track"),
    ('{"track":{"toptags":{}}}', None, "no_toptags"),
    ('{"track"', None, "not_json"),
]


def test_lookup_bodies(spark):
    df = spark.createDataFrame([(i, b[0]) for i, b in enumerate(LOOKUP_BODIES)], "i int, body string")
    for row in parse_track_lookups(df, reasons=True).collect():
        assert (row.tags, row.reason) == LOOKUP_BODIES[row.i][1:]


def test_long_chain_is_one_component(spark):
    edges = spark.range(130).select(F.format_string("n%03d", "id").alias("src"),
                                    F.format_string("n%03d", F.col("id") + 1).alias("dst"))
    labels = connected_components(edges).collect()
    assert len(labels) == 131 and {row.label for row in labels} == {"n000"}


def test_correlation_of_constants_is_null(spark):
    counts = spark.createDataFrame([(e, g, 1) for e in "abc" for g in ("rock", "pop")] + [("a", "folk", 2)],
                                   "entity string, genre string, n long")
    same = spark.createDataFrame([(e, 0.1) for e in "abc"], "entity string, value double")
    assert {row.r for row in genre_indicator_correlation(counts, same).collect()} == {None}
    even = counts.where("genre != 'folk'")
    varied = spark.createDataFrame([("a", 0.1), ("b", 0.2), ("c", 0.7)], "entity string, value double")
    assert {row.r for row in genre_indicator_correlation(even, varied).collect()} == {None}


def test_url_template_keeps_percent_signs(spark):
    plan = spark.createDataFrame([("new land", 3)], "entity string, page int")
    url = page_request_urls(plan, "http://example.org/a%20b?c={entity}&p={page}&n={limit}").first().url
    assert url == "http://example.org/a%20b?c=new%20land&p=3&n=50"


@pytest.mark.parametrize("value", [1.2345678901234568e-05, 1e21, 1e-19, -2.5e-7, 12345678.5, 0.1, 3.0, 1.7976931348623157e308])
def test_plain_decimal_reads_back(spark, value):
    text = spark.range(1).select(plain_decimal(F.lit(value))).first()[0]
    assert float(text) == value and "e" not in text.lower()


def test_simple_case_mapping(spark):
    assert spark.range(1).select(normalize_tag(F.lit("İ-ΟΣ"))).first()[0] == "i οσ"
