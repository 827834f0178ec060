"""Small hand-made inputs for the corner cases of every step.

All rows here are made up for the tests.
"""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from chartscope.operators import catalog, charts, indicators, tiers
from chartscope.operators.ranking import assign_buckets, bucket_ranges, rank_entities
from chartscope.operators.vocabulary import clean_genre_vocabulary, fill_vocabulary, keep_vocabulary_terms
from chartscope.operators.tags import merge_tag_variants
from chartscope.functions.text import plain_decimal, rounded_label


def lines_df(spark, lines):
    return spark.createDataFrame(list(enumerate(lines, start=1)), "line_no long, line string")


def test_wide_fields_honour_quotes(spark):
    df = lines_df(spark, ['1,"Avalon, North","0.5"', ',Region Z,..', '2,"q""uote",0.1', 'short'])
    got = {r.line_no: (r.entity, r.value_text, r.n_fields)
           for r in indicators.wide_indicator_fields(df).collect()}
    assert got == {1: ("Avalon, North", "0.5", 3), 2: ("Region Z", "..", 3), 3: ('q"uote', "0.1", 3)}


def test_numeric_value_filter(spark):
    values = ["0.5", ".5", "5.", "1.2.3", "..", "", "-1", "1e3", " 0.5", "NaN"]
    df = lines_df(spark, [f"1,A{i},{v}" for i, v in enumerate(values)])
    kept = {r.value_text for r in indicators.numeric_value_filter(indicators.wide_indicator_fields(df)).collect()}
    assert kept == {"0.5", ".5", "5.", "1.2.3"}
    wide = {r.entity: r.value for r in indicators.wide_indicator_values(df).collect()}
    assert wide == {"a0": 0.5, "a1": 0.5, "a2": 5.0}


def test_wide_values_later_line_wins_and_header_skipped(spark):
    df = lines_df(spark, ["Rank (2017),Country,1990,2017", "1,Avalon,0.1,0.2", "2,Bree,0.3,0.4",
                          "1,AVALON,0.1,0.25"])
    got = {r.entity: (r.value, r.line_no) for r in indicators.wide_indicator_values(df).collect()}
    assert got == {"avalon": (0.25, 4), "bree": (0.4, 3)}


def test_panel_values_filters(spark):
    df = lines_df(spark, ["Entity,Code,Year,Rate (%)", "A,AAA,2017,1.5", "A,AAA,2016,1.4",
                          "Region,,2017,2", "short", "B,BBB,2017,", "C,CCC,2017,nan"])
    got = {r.entity: r.value for r in indicators.panel_indicator_values(df).collect()}
    assert got == {"a": 1.5}
    latest = {r.entity: (r.period, r.value) for r in indicators.latest_panel_value(df).collect()}
    assert latest == {"a": ("2017", 1.5)}


@pytest.mark.parametrize("n, floor_sizes, ceil_sizes", [
    (194, [12] * 14 + [26], [13] * 14 + [12]),
    (189, [12] * 14 + [21], [13] * 14 + [7]),
    (196, [13] * 14 + [14], [14] * 14),
    (25, [1] * 14 + [11], [2] * 12 + [1]),
    (4, [1] * 4, [1] * 4),
])
def test_bucket_sizes(spark, n, floor_sizes, ceil_sizes):
    values = spark.createDataFrame([(f"e{i:03d}", float(i % 7)) for i in range(n)], "entity string, value double")
    ranked = rank_entities(values, partitions=3)
    for sizing, sizes in (("floor", floor_sizes), ("ceil", ceil_sizes)):
        got = assign_buckets(ranked, 15, sizing).groupBy("bucket").count().orderBy("bucket").collect()
        assert [r["count"] for r in got] == sizes


def test_rank_is_total_and_breaks_ties_by_entity(spark):
    rows = [("b", 1.0), ("a", 1.0), ("c", 0.5)] + [(f"h{i:04d}", 2.0) for i in range(500)]
    values = spark.createDataFrame(rows, "entity string, value double")
    got = rank_entities(values, partitions=4).orderBy("rnk").collect()
    expected = sorted(rows, key=lambda r: (r[1], r[0]))
    assert [(r.entity, r.rnk) for r in got] == [(e, i) for i, (e, _) in enumerate(expected, start=1)]


def test_bucket_ranges_do_not_overlap(spark):
    values = spark.createDataFrame([(f"e{i}", float(i // 3)) for i in range(100)], "entity string, value double")
    ranges = bucket_ranges(assign_buckets(rank_entities(values), 15)).orderBy("bucket").collect()
    assert sum(r.entities for r in ranges) == 100
    assert all(a.hi <= b.lo for a, b in zip(ranges, ranges[1:]))


def test_vocabulary_cleaning(spark):
    df = lines_df(spark, ["Sea-Shanty / Folk", "FOLK", "  Ember-Folk\r", "Various / ", "holiday: other", ""])
    got = {r.genre for r in clean_genre_vocabulary(df).collect()}
    assert got == {"sea shanty", "folk", "ember folk", "various", "holiday: other"}


def test_variants_merge_and_match(spark):
    counts = spark.createDataFrame([(1, "Hip-Hop", 3), (1, "hip hop", 2), (1, " folk", 1), (1, "folk/pop", 1),
                                    (1, "---", 4)], "bucket int, tag string, n long")
    vocab = spark.createDataFrame([("hip hop",), ("folk",), ("pop",)], "genre string")
    merged = merge_tag_variants(counts)
    kept = {(r.genre, r.n) for r in keep_vocabulary_terms(merged, vocab).collect()}
    assert kept == {("hip hop", 5)}
    filled = fill_vocabulary(keep_vocabulary_terms(merged, vocab), vocab,
                             spark.createDataFrame([(1,), (2,)], "bucket int"))
    assert filled.count() == 6 and filled.where("n > 0").count() == 1


def _chart_body(tracks):
    return json.dumps({"tracks": {"track": tracks, "@attr": {"page": "1"}}})


def test_chart_validity_and_latest_fetch(spark):
    t = [{"name": "One", "mbid": '"id-1"', "artist": {"name": "A"}}, {"name": "Two", "artist": {"name": "B"}}]
    rows = [
        (1, "Avalon ", 1, "2026-11-02 01:00:00", 200, _chart_body(t)),
        (2, "avalon", 1, "2026-11-02 02:00:00", 200, _chart_body(t[:1])),
        (3, "AVALON", 1, "2026-11-02 03:00:00", 429, '{"error":29,"message":"Rate limit"}'),
        (4, "avalon", 2, "2026-11-02 01:00:00", 200, '{"tracks":{"track":null}}'),
        (5, "avalon", 3, "2026-11-02 01:00:00", 502, "<html>Bad Gateway</html>"),
        (6, "avalon", 4, "2026-11-02 01:00:00", 200, ""),
        (7, "avalon", 5, "2026-11-02 01:00:00", 200, '{"tracks":{"track":[{"name":"x"'),
        (8, "avalon", 6, "2026-11-02 01:00:00", 200, _chart_body([])),
        (8, "avalon", 6, "2026-11-02 01:00:00", 200, _chart_body([])),
    ]
    pages = (spark.createDataFrame(rows, "fetch_id long, entity string, page int, ts string, status int, body string")
             .select("fetch_id", "entity", "page", F.to_timestamp("ts").alias("fetched_at"),
                     F.to_timestamp("ts").alias("landed_at"), "status", "body"))
    got = [(r.entity, r.page, r.pos, r.item_id, r.artist, r.title, r.fetch_id)
           for r in charts.chart_rows(pages).collect()]
    assert got == [("avalon", 1, 1, "id-1", "A", "One", 2)]
    reasons = {r.fetch_id: r.reason for r in charts.quarantine_chart_pages(pages).collect()}
    assert reasons == {3: "error", 4: "no_tracks", 5: "not_json", 6: "empty", 7: "not_json"}
    from chartscope.sources.chart_log import parse_chart_pages
    parsed = parse_chart_pages(pages, reasons=True).drop("body")
    assert {r.fetch_id: r.reason for r in charts.quarantine_chart_pages(parsed, parsed=True).collect()} == reasons
    assert [tuple(r) for r in charts.chart_rows(parsed, parsed=True).collect()] == got
    outcomes = {(r.status, r.outcome): (r.fetches, r.copies) for r in charts.chart_fetch_outcomes(pages).collect()}
    assert outcomes[(200, "valid")] == (3, 1)


def test_lookup_reasons_and_catalog(spark):
    good = json.dumps({"track": {"toptags": {"tag": [{"name": "Rock"}, {"url": "u"}, {"name": "Indie-Pop"}]}}})
    newer = json.dumps({"track": {"toptags": {"tag": [{"name": "Jazz"}]}}})
    rows = [
        (1, "id-1", "A", "One", "2026-11-02 01:00:00", good),
        (2, '"id-1"', "A", "One", "2026-11-02 02:00:00", newer),
        (3, "id-1", "A", "One", "2026-11-02 03:00:00", '{"error":6,"message":"Track not found"}'),
        (4, None, "B", "Two", "2026-11-02 01:00:00", json.dumps({"track": {"toptags": {"tag": {"name": "Solo"}}}})),
        (5, "", "C", "Three", "2026-11-02 01:00:00", json.dumps({"track": {"toptags": {"tag": []}}})),
        (6, "", "D", "Four", "2026-11-02 01:00:00", json.dumps({"track": {"name": "x"}})),
        (7, "", "E", "Five", "2026-11-02 01:00:00", "<html>502</html>"),
        (8, "", "F", "Six", "2026-11-02 01:00:00", "  "),
        (9, "", "G", "Seven", "2026-11-02 01:00:00", json.dumps({"other": 1})),
    ]
    lookups = (spark.createDataFrame(rows, "lookup_id long, mbid string, artist string, title string, ts string, body string")
               .select("lookup_id", "mbid", "artist", "title", F.to_timestamp("ts").alias("fetched_at"),
                       F.lit(200).alias("status"), "body"))
    cat = {(r.item_id, r.artist, r.title): (list(r.tags), r.lookup_id) for r in catalog.item_tags(lookups).collect()}
    assert cat[("id-1", None, None)] == (["Jazz"], 2)
    assert cat[(None, "B", "Two")] == (["---"], None)
    reasons = {r.lookup_id: r.reason for r in catalog.quarantine_track_lookups(lookups).collect()}
    assert reasons == {3: "error", 4: "bad_tags", 5: "no_tags", 6: "no_toptags", 7: "not_json",
                       8: "empty", 9: "no_track"}
    from chartscope.sources.lookup_log import parse_track_lookups
    parsed = parse_track_lookups(lookups, reasons=True).drop("body")
    assert {r.lookup_id: r.reason for r in catalog.quarantine_track_lookups(parsed, parsed=True).collect()} == reasons
    lists = {r.lookup_id: list(r.tags) for r in catalog.item_tag_lists(lookups).collect()}
    assert lists[1] == ["Rock", "Indie-Pop"] and lists[4] == ["---"]


def test_enrichment_never_falls_back_to_name(spark):
    rows = spark.createDataFrame([("x", 1, 1, "id-9", "A", "One"), ("x", 1, 2, "", "A", "One"),
                                  ("x", 1, 3, "", "Z", "None")],
                                 "entity string, page int, pos int, item_id string, artist string, title string")
    cat = spark.createDataFrame([(None, "A", "One", ["rock"], 1)],
                                "item_id string, artist string, title string, tags array<string>, lookup_id long")
    got = {r.pos: list(r.tags) for r in catalog.enrich_with_tags(rows, cat).collect()}
    assert got == {1: ["---"], 2: ["rock"], 3: ["---"]}


def test_number_formats(spark):
    df = spark.createDataFrame([(0.7,), (0.9535,), (1e-4,), (0.571,), (1.0,)], "x double")
    got = [(r.p, r.l) for r in df.select(plain_decimal(F.col("x")).alias("p"), rounded_label(F.col("x")).alias("l")).collect()]
    assert got == [("0.7", "0.7"), ("0.9535", "0.954"), ("0.0001", "0"), ("0.571", "0.571"), ("1.0", "1")]


def test_share_matrix_zero_means_outside_top(spark):
    counts = spark.createDataFrame([(1, "a", 3), (1, "b", 1), (2, "a", 1), (2, "b", 3)], "tier int, genre string, n long")
    ranked = tiers.rank_genres(tiers.tier_shares(counts))
    got = {r.genre: tuple(r[1:]) for r in tiers.share_matrix(ranked, k=1).collect()}
    assert got == {"a": (75.0, 0.0, 0.0, 0.0, 0.0), "b": (0.0, 75.0, 0.0, 0.0, 0.0)}


def test_short_tiers(spark):
    profile = spark.createDataFrame([(b, float(b), float(b), "g", 1) for b in range(1, 5)],
                                    "bucket int, lo double, hi double, genre string, n long")
    got = tiers.tier_comparison(profile).orderBy("tier").collect()
    assert [(r.tier, r.lo, r.hi, r.n) for r in got] == [(1, 1.0, 3.0, 3), (2, 4.0, 4.0, 1)]
