"""Moods, artists, standard errors, partial correlations, name links and curated terms
against brute-force versions built from the plain-Python model."""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter, defaultdict

import numpy as np
import pytest

from chartscope.operators import analysis, quality
from chartscope.operators.models import correlation_significance
from chartscope.plans import jobs
from tests import model as M


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def ctx(data_dir):
    vocab, enriched = M.vocabulary(data_dir), M.enriched(data_dir)
    occ = M.occurrences(enriched)
    return {"vocab": vocab, "enriched": enriched, "occ": occ, "egc": M.entity_genre_counts(occ, vocab),
            "wide": M.wide_values(data_dir), "panel": M.panel_values(data_dir)}


def latest_panel(data_dir):
    latest = {}
    for line_no, entity, code, period, value in M.panel_rows(data_dir):
        if code and value is not None and re.fullmatch("[0-9]{4}", period):
            latest[entity.lower()] = max(latest.get(entity.lower(), ("", 0, 0)), (period, line_no, value))
    return {entity: (value, line_no) for entity, (_, line_no, value) in latest.items()}


def test_latest_panel_profile(spark, data_dir, ctx):
    expected = M.profile(latest_panel(data_dir), ctx["enriched"], ctx["vocab"])
    got = {(r.bucket, r.genre): (r.lo, r.hi, r.n) for r in jobs.latest_panel_genre_profile(spark, data_dir).collect()}
    assert got == expected


def jackknife(counts, tier_of):
    """Share and standard error per (tier, genre), leaving out every area in turn."""
    areas = defaultdict(lambda: defaultdict(Counter))
    for (entity, genre), n in counts.items():
        if entity in tier_of:
            areas[tier_of[entity]][entity][genre] += n
    out = {}
    for tier, mixes in areas.items():
        total = sum(mixes.values(), Counter())
        size, m = sum(total.values()), len(mixes)
        for genre, n in total.items():
            if m == 1:
                out[tier, genre] = (n, 100 * n / size, None, 1)
                continue
            p = np.array([100 * (n - mix[genre]) / (size - sum(mix.values())) for mix in mixes.values()])
            se = math.sqrt((m - 1) / m * ((p - p.mean()) ** 2).sum())
            out[tier, genre] = (n, 100 * n / size, se, m)
    return out


def same_errors(rows, expected):
    got = {(r.tier, r.genre): (r.n, r.pct, r.se, r.entities) for r in rows}
    assert got.keys() == expected.keys()
    for key, (n, pct, se, m) in expected.items():
        assert (got[key][0], got[key][3]) == (n, m) and got[key][1] == pytest.approx(pct)
        assert got[key][2] == (None if se is None else pytest.approx(se, rel=1e-7, abs=1e-9))


def test_tier_share_errors(spark, data_dir, ctx):
    tier_of = {e: (b - 1) // 3 + 1 for e, b in M.buckets(ctx["wide"]).items()}
    same_errors(jobs.tier_share_errors(spark, data_dir).collect(), jackknife(ctx["egc"], tier_of))


def test_tier_share_errors_of_few_areas(spark):
    # Made-up counts: a lone area, equal areas, and a genre that only one area has.
    counts = {("a", "rock"): 3, ("a", "folk"): 1, ("b", "rock"): 2, ("c", "rock"): 5,
              ("d", "rock"): 1, ("d", "folk"): 1, ("e", "rock"): 2, ("e", "folk"): 2}
    tier_of = {"a": 1, "b": 2, "c": 2, "d": 3, "e": 3}
    rows = analysis.tier_share_errors(
        spark.createDataFrame([(*k, n) for k, n in counts.items()], "entity string, genre string, n long"),
        spark.createDataFrame(list(tier_of.items()), "entity string, tier int")).collect()
    same_errors(rows, jackknife(counts, tier_of))


def test_partial_correlations_are_those_of_residuals(spark, data_dir, ctx):
    totals = Counter()
    for (entity, _), n in ctx["egc"].items():
        totals[entity] += n
    areas = sorted(e for e in totals if e in ctx["wide"] and e in ctx["panel"])
    a, b = (np.array([ctx[side][e][0] for e in areas]) for side in ("wide", "panel"))

    def rest(x, held):
        line = np.polyfit(held, x, 1)
        return x - np.polyval(line, held)

    got = {r.genre: r for r in jobs.genre_partial_correlation(spark, data_dir).collect()}
    assert got.keys() == {g for (e, g) in ctx["egc"] if e in areas}
    for genre, row in got.items():
        s = np.array([ctx["egc"].get((e, genre), 0) / totals[e] for e in areas])
        assert row.entities == (s > 0).sum()
        assert row.r_wide == pytest.approx(np.corrcoef(rest(s, b), rest(a, b))[0, 1], abs=1e-7)
        assert row.r_panel == pytest.approx(np.corrcoef(rest(s, a), rest(b, a))[0, 1], abs=1e-7)


def test_partial_correlations_of_few_areas(spark):
    # Made-up counts: rows without an area, and areas that lack a value, count nowhere.
    counts = spark.createDataFrame([("a", "rock", 3), ("a", "folk", 1), ("b", "ska", 2), (None, "rock", 5), ("c", "rock", 1), ("d", "folk", 4),
                                    ("d", "rock", 1), ("e", "rock", 1)], "entity string, genre string, n long")
    table = lambda *rows: spark.createDataFrame(list(rows), "entity string, value double")
    alone = analysis.genre_partial_correlation(counts, table(("a", 1.0), ("b", 2.0), (None, 3.0)), table(("a", 5.0), ("c", 6.0), (None, 7.0)))
    assert {tuple(row) for row in alone.collect()} == {("rock", 1, None, None), ("folk", 1, None, None)}
    wide, panel = {"a": 1.0, "c": 2.0, "d": 4.0, "e": 3.0}, {"a": 2.0, "c": 1.0, "d": 5.0, "e": 7.0, "b": 1.0}
    got = {row.genre: row for row in analysis.genre_partial_correlation(counts, table(*wide.items()), table(*panel.items())).collect()}
    s, a, b = [0.25, 0, 0.8, 0], [*wide.values()], [panel[area] for area in wide]
    (_, sa, sb), (_, _, ab), _ = np.corrcoef([s, a, b])
    assert got.keys() == {"rock", "folk"} and (got["folk"].entities, got["rock"].entities) == (2, 4)
    for sign, genre in ((1, "folk"), (-1, "rock")):  # The areas' only other genre.
        assert got[genre].r_wide == pytest.approx(sign * (sa - sb * ab) / math.sqrt((1 - sb ** 2) * (1 - ab ** 2)))
        assert got[genre].r_panel == pytest.approx(sign * (sb - sa * ab) / math.sqrt((1 - sa ** 2) * (1 - ab ** 2)))


def test_mood_by_indicators(spark, data_dir, ctx):
    happy, sad = Counter(), Counter()
    for tags, lookup_id in M.item_tags(data_dir).values():
        if lookup_id is None:
            continue
        norms = {M.norm(t) for t in tags}
        moods = {M.strip(t) for t in norms}
        for genre in norms & ctx["vocab"].keys():
            happy[genre] += "happy" in moods
            sad[genre] += bool(moods & {"sad", "emotional"})
    score = {g: happy[g] / (happy[g] + sad[g]) for g in happy if happy[g] + sad[g]}
    a, b = M.buckets(ctx["wide"], k=2), M.buckets(ctx["panel"], k=2)
    entities, n, weighted = Counter((a[e], b[e]) for e in a if e in b), Counter(), Counter()
    for (e, g), count in ctx["egc"].items():
        if e in a and e in b and g in score:
            n[a[e], b[e]] += count
            weighted[a[e], b[e]] += count * score[g]
    got = {(r.bucket_a, r.bucket_b): (r.entities, r.n, r.happiness) for r in jobs.mood_by_indicators(spark, data_dir).collect()}
    assert got == {c: (entities[c], n[c], pytest.approx(weighted[c] / n[c]) if n[c] else None) for c in entities}


def test_genre_leading_artists(spark, data_dir, ctx):
    artist_of = {key: row[1] for key, row in M.chart_rows(data_dir).items()}
    rows, total, areas = Counter(), Counter(), defaultdict(set)
    for key, tags in ctx["enriched"].items():
        if key[1] <= 9:
            for genre in {M.norm(t) for t in tags} & ctx["vocab"].keys():
                total[genre] += 1
                if artist_of[key] is not None:
                    rows[genre, artist_of[key]] += 1
                    areas[genre, artist_of[key]].add(key[0])
    expected = {}
    for genre in total:
        ranked = sorted((-n, artist) for (g, artist), n in rows.items() if g == genre)[:3]
        for rnk, (n, artist) in enumerate(ranked, start=1):
            expected[genre, rnk] = (artist, -n, len(areas[genre, artist]), pytest.approx(-n * 100 / total[genre]))
    got = {(r.genre, r.rnk): (r.artist, r.n, r.entities, r.pct) for r in jobs.genre_leading_artists(spark, data_dir).collect()}
    assert got == expected


def test_linked_area_names(spark):
    # Made-up area names.
    panel = ["avalon", "republic of kora", "bree isl", "north bree", "bree north", "(?)", "nowhere", "côte d'or"]
    chart = ["avalon", "kora, republic of", "bree islands", "north-bree", "!!", "d'or, côte", "or d côte"]
    assert all(unicodedata.is_normalized("NFC", name) for name in panel + chart)
    frames = [spark.createDataFrame([(name,) for name in side], "entity string") for side in (panel, chart)]
    got = {r.entity: (r.chart_entity, r.link) for r in quality.linked_area_names(*frames).collect()}
    assert got == {"avalon": ("avalon", "same"), "republic of kora": ("kora, republic of", "reworded"),
                   "bree isl": ("bree islands", "reworded"), "north bree": (None, "ambiguous"),
                   "bree north": (None, "ambiguous"), "(?)": (None, "none"), "nowhere": (None, "none"),
                   "côte d'or": (None, "ambiguous")}


def test_curated_vocabulary(spark, data_dir, ctx):
    heard = Counter(row[5] for row in ctx["occ"])
    some = sorted(ctx["vocab"])[0]
    got = {r.genre: (r.added, r.n) for r in jobs.curated_vocabulary(
        spark, data_dir, extra=("Sound-Track / rnb", some), exclude=("Noise", "RNB", "never listed")).collect()}
    terms = ctx["vocab"].keys() | {"sound track"}
    assert got == {t: (t not in ctx["vocab"], heard[t]) for t in terms - {"noise", "rnb"}}


def test_permutations_pair_all_areas_anew(spark):
    # Of the 24 pairings of four evenly spaced values, two give |r| = 1: p is about 2 / 24.
    counts = [(area, genre, n) for i, area in enumerate("abcd", 1) for genre, n in (("rock", 10 * i), ("jazz", 100 - 10 * i))]
    genre_counts = spark.createDataFrame(counts, "entity string, genre string, n long")
    values = spark.createDataFrame([(area, float(i)) for i, area in enumerate("abcd", 1)], "entity string, value double")
    got = {r.genre: r for r in correlation_significance(genre_counts, values, permutations=399).collect()}
    assert got["rock"].r == pytest.approx(1) and got["jazz"].r == pytest.approx(-1)
    assert got["rock"].p_value == got["jazz"].p_value
    assert 0.04 < got["rock"].p_value < 0.14
