"""Genre trees, recovered tags, tags over time, levels and trends against plain Python."""

from __future__ import annotations

import bisect
import csv
import itertools
import json
import random
import re
import unicodedata
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from chartscope.functions.text import csv_fields
from chartscope.operators import analysis, graph, history, names, spelling, trends
from chartscope.plans import jobs
from tests import model as M


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def study(data_dir):
    vocab, enriched = M.vocabulary(data_dir), M.enriched(data_dir)
    return {"vocab": vocab, "enriched": enriched, "occurrences": M.occurrences(enriched), "catalog": M.item_tags(data_dir),
            "wide": M.wide_values(data_dir), "panel": M.panel_values(data_dir), "rows": M.chart_rows(data_dir)}


def plain_tree(catalog: dict, vocab: dict, least: int = 5) -> dict[str, tuple]:
    sets = [{M.norm(tag) for tag in tags} & set(vocab) for tags, lookup_id in catalog.values() if lookup_id is not None]
    items = Counter(genre for genres in sets for genre in genres)
    both = Counter(pair for genres in sets for pair in itertools.permutations(genres, 2))
    parent = {}
    for b in items:
        above = [(items[a], a) for a in items if both[a, b] >= least and 2 * both[a, b] > items[b] and 2 * both[a, b] <= items[a]]
        parent[b] = min(above)[1] if above else None
    out = {}
    for genre in items:
        root, depth = genre, 0
        while parent[root]:
            root, depth = parent[root], depth + 1
        out[genre] = (items[genre], parent[genre], root, depth)
    return out


def test_genre_tree_and_subgenres(spark, data_dir, study):
    tree = plain_tree(study["catalog"], study["vocab"])
    assert {row.genre: tuple(row)[1:] for row in jobs.genre_tree(spark, data_dir).collect()} == tree
    profile = M.profile(study["panel"], study["enriched"], study["vocab"])
    heard = defaultdict(Counter)
    for (bucket, genre), (_, _, n) in profile.items():
        heard[(bucket - 1) // 3 + 1][genre] += n or 0
    expected = {}
    for tier, (lo, hi) in M.tier_bounds(profile).items():
        below = {g: n for g, n in heard[tier].items() if n and tree.get(g, (0, None))[1]}
        only = [g for g in below if not any(heard[t][g] for t in heard if t != tier)]
        total = sum(heard[tier].values())
        expected[tier] = (lo, hi, len(below), len(only), sum(below.values()), pytest.approx(sum(below.values()) * 100 / total) if total else None)
    assert {row.tier: tuple(row)[1:] for row in jobs.tier_subgenres(spark, data_dir).collect()} == expected


def test_hand_made_tree_is_recovered(spark):
    # Made-up tracks: techno lies in electronic, acid techno in techno; rock stands alone.
    chains = [["electronic"]] * 30 + [["electronic", "techno"]] * 12 + [["electronic", "techno", "acid techno"]] * 6 + [["rock"]] * 9
    rows = [(f"id{i}", None, None, tags, i) for i, tags in enumerate(chains)] + [("idx", None, None, ["rock", "techno"], None)]
    catalog = spark.createDataFrame(rows, "item_id string, artist string, title string, tags array<string>, lookup_id long")
    vocab = spark.createDataFrame([("electronic",), ("techno",), ("acid techno",), ("rock",), ("unheard",)], "genre string")
    assert sorted(map(tuple, graph.genre_tree(catalog, vocab).collect())) == [
        ("acid techno", 6, "techno", "electronic", 2), ("electronic", 48, None, "electronic", 0),
        ("rock", 9, None, "rock", 0), ("techno", 18, "electronic", "electronic", 1)]


def one_edit(a: str, b: str) -> bool:
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    x, y = a[start:], b[start:]
    return x[1:] == y[1:] or x[1:] == y or x == y[1:] or (x[:2] == y[1::-1] and x[2:] == y[2:] and len(y) > 1)


def test_recovered_tag_genres(spark, data_dir, study):
    vocab = study["vocab"]
    expected: dict[tuple, tuple] = {}
    for norm, n in Counter(o[5] for o in study["occurrences"]).items():
        for part in map(M.strip, M.norm(norm).split("/")) if norm not in vocab else ():
            near = [part] if part in vocab else [term for term in vocab if one_edit(part, term)]
            if part and len(near) == 1:
                edits = int(near[0] != part)
                expected[norm, near[0]] = (min(edits, expected.get((norm, near[0]), (1,))[0]), n)
    got = {(row.norm, row.genre): (row.edits, row.n) for row in jobs.recovered_tag_genres(spark, data_dir).collect()}
    assert got == expected


def test_one_edit_links_match_all_pairs(spark):
    rng = random.Random(5)
    terms = sorted({"".join(rng.choices("abé", k=rng.randint(0, 5))) for _ in range(60)} - {""})
    words = sorted({"".join(rng.choices("abé", k=rng.randint(0, 6))) for _ in range(300)})
    got = spelling.nearest_terms(spark.createDataFrame([(w,) for w in words], "word string"),
                                 spark.createDataFrame([(t,) for t in terms], "genre string")).collect()
    near = {w: [w] if w in terms else [t for t in terms if one_edit(w, t)] for w in words}
    assert {row.word: (row.genre, row.edits) for row in got} == {w: (t[0], int(t[0] != w)) for w, t in near.items() if len(t) == 1}


def name_words(name: str | None) -> frozenset:
    kept = "".join(c if unicodedata.category(c)[0] in "LM" or unicodedata.category(c) == "Nd" else " " for c in (name or "").lower())
    return frozenset(kept.split())


def near_names(wanted: set, offered: list[tuple], least: float = 0.8) -> dict[tuple, tuple]:
    def alike(a: frozenset, b: frozenset) -> float:
        return len(a & b) / len(a | b) if a and b else 0.0

    out = {}
    for track in wanted:
        mine = [name_words(part) for part in track]
        found = [(min(map(alike, mine, words)), order, tags) for words, order, tags in offered]
        best = max(((s, order, tags) for s, order, tags in found if s >= least), default=None)
        if best:
            out[track] = (best[1][1], pytest.approx(best[0]), best[2])
    return out


def plain_near_names(data_dir: str, study: dict) -> dict[tuple, tuple]:
    wanted = {(artist, title) for (_, page, _), (item_id, artist, title, _) in study["rows"].items() if page <= 9 and not item_id}
    wanted -= {key[1:] for key, (_, lookup_id) in study["catalog"].items() if lookup_id is not None and key[0] is None}
    lookups = M.read(data_dir, "track_lookups").drop_duplicates("lookup_id")
    offered = [([name_words(row.artist), name_words(row.title)], (row.fetched_at, row.lookup_id), tags)
               for row in lookups.itertuples() if (tags := M.lookup_tags(row.body))]
    return near_names(wanted, offered)


def test_near_name_tags(spark, data_dir, study):
    got = {(row.artist, row.title): (row.lookup_id, row.similarity, row.tags) for row in jobs.near_name_tags(spark, data_dir).collect()}
    assert got == plain_near_names(data_dir, study)


def test_recovered_panel_profile(spark, data_dir, study):
    vocab, near = study["vocab"], plain_near_names(data_dir, study)
    links = {row.chart_entity: row.entity for row in jobs.linked_area_names(spark, data_dir).collect() if row.chart_entity}
    values = {row.entity: (row.value, 0) for row in jobs.latest_panel_value(spark, data_dir).collect()}

    def genres(norm: str) -> set[str]:
        found = set()
        for part in [norm] if norm in vocab else filter(None, map(M.strip, M.norm(norm).split("/"))):
            terms = [part] if part in vocab else [term for term in vocab if one_edit(part, term)]
            found |= set(terms) if len(terms) == 1 else set()
        return found

    repaired = {}
    for (entity, page, pos), tags in study["enriched"].items():
        item_id, artist, title, _ = study["rows"][entity, page, pos]
        tags = near[artist, title][2] if not item_id and (artist, title) in near else tags
        if entity in links:
            repaired[links[entity], page, pos] = [genre for tag in tags for genre in genres(M.norm(tag))]
    plain = M.profile(values, study["enriched"], vocab)
    expected = {(bucket, genre): (lo, hi, n, plain.get((bucket, genre), (0, 0, 0))[2] if genre else None)
                for (bucket, genre), (lo, hi, n) in M.profile(values, repaired, vocab).items()}
    got = {(row.bucket, row.genre): (row.lo, row.hi, row.n, row.n_plain) for row in jobs.recovered_panel_profile(spark, data_dir).collect()}
    assert got == expected and all(n >= n_plain for _, _, n, n_plain in got.values() if n)


def test_lookups_by_id_and_name_match_the_catalog(spark, data_dir, study):
    """Also the area's bucket of every chart row of the first nine pages."""
    by_id, by_name, bucketed = {}, {}, {}
    bucket_of = M.buckets(study["wide"])
    for key, (item_id, artist, title, _) in study["rows"].items():
        tags = study["catalog"].get((item_id, None, None) if item_id else (None, artist, title), (None,))[0]
        (by_id if item_id else by_name)[key] = (item_id, tags) if item_id else (artist, title, tags)
        if key[1] <= 9 and key[0] in bucket_of:
            bucketed[key] = (bucket_of[key[0]], study["enriched"][key])
    for job, expected in ((jobs.lookup_by_id, by_id), (jobs.lookup_by_name, by_name), (jobs.attach_bucket, bucketed)):
        assert {tuple(row)[:3]: tuple(row)[3:] for row in job(spark, data_dir).collect()} == expected


def test_near_names_of_many_words(spark):
    # Made-up names over few words, so that many pairs are close to the limit.
    rng = random.Random(9)
    name = lambda: " ".join(rng.choices("one two three four five six seven".split(), k=rng.randint(1, 7)))
    plan = [("name", name(), name()) for _ in range(400)] + [("name", None, "one"), ("name", "!", "?"), ("id", None, None)]
    body = '{"track": {"toptags": {"tag": [{"name": "rock"}]}}}'
    rows = [(i, "m" * (i % 2), name().upper(), f"({name()})", body) for i in range(700)]
    lookups = spark.createDataFrame(rows, "lookup_id long, mbid string, artist string, title string, body string").withColumns(
        {"fetched_at": F.timestamp_seconds(F.col("lookup_id") % 7), "status": F.lit(200)})
    requests = spark.createDataFrame(plan, "kind string, artist string, title string").distinct()
    got = {(row.artist, row.title): (row.lookup_id, row.similarity, row.tags) for row in names.near_name_tags(requests, lookups).collect()}
    offered = [([name_words(artist), name_words(title)], (i % 7, i), ["rock"]) for i, _, artist, title, _ in rows]
    assert got == near_names({track[1:] for track in plan if track[0] == "name"}, offered) and len(got) > 20


def test_tags_at_fetch_time(spark, data_dir):
    known = defaultdict(list)
    for row in M.read(data_dir, "track_lookups").drop_duplicates("lookup_id").itertuples():
        if tags := M.lookup_tags(row.body):
            known[M.request_key(row.mbid, row.artist, row.title)].append(((row.fetched_at, row.lookup_id), tags))
    expected = {}
    for row in M.read(data_dir, "chart_pages").drop_duplicates("fetch_id").itertuples():
        for pos, track in enumerate(M.chart_tracks(row.body) or [], 1):
            key = M.request_key(track.get("mbid"), (track.get("artist") or {}).get("name"), track.get("name"))
            lookups = sorted(known[key], key=lambda x: x[0])
            at = bisect.bisect_right([time for (time, _), _ in lookups], row.fetched_at)
            tags, lookup_id = (lookups[at - 1][1], lookups[at - 1][0][1]) if at else (["---"], None)
            expected[row.fetch_id, pos] = (M.strip(row.entity).lower(), row.page, tags, lookup_id)
    for slot in ("hour", "day"):
        found = history.tags_at_fetch_time(*(jobs.Study(spark, data_dir).table(name) for name in ("chart_pages", "track_lookups")), slot)
        assert {(row.fetch_id, row.pos): tuple(row)[2:] for row in found.collect()} == expected


def test_tags_at_fetch_time_of_copies_and_odd_rows(spark):
    # Made-up log rows: hours of one day, with copies, broken bodies and tracks without names.
    body = lambda *tracks: json.dumps({"tracks": {"track": [{"mbid": i, "name": n, "artist": {"name": a}} for i, a, n in tracks]}})
    tags = lambda *names: json.dumps({"track": {"toptags": {"tag": [{"name": name} for name in names]}}})
    song, unnamed = ("", "Ann", "Song"), ("", None, None)
    pages = [(1, "Kora", 1, 10.5, body(song, song, unnamed))] * 3 + [
        (2, None, None, 12.0, body(("m1", "Ann", "Song"), song)), (3, "kora ", 1, 9.0, body(song)), (4, "kora", 2, 10.5, body(song)),
        (5, "kora", 3, 10.5, body()), (6, "kora", 4, 10.5, None), (7, "kora", 5, 10.5, "{")]
    lookups = [(1, None, "Ann", "Song", 9.5, tags("old"))] * 2 + [
        (2, "", "Ann", "Song", 10.75, tags("later")), (3, None, "Ann", "Song", 12.0, tags("tie")), (4, None, "Ann", "Song", 12.0, tags("won")),
        (5, None, "Ann", "Song", 10.0, "{"), (6, None, None, None, 10.25, tags("none", "named")), (7, "m1", "Ann", "Song", 13.0, tags("late"))]
    pages = spark.createDataFrame(pages, "fetch_id long, entity string, page int, hour double, body string")
    lookups = spark.createDataFrame(lookups, "lookup_id long, mbid string, artist string, title string, hour double, body string")
    found = history.tags_at_fetch_time(*(log.withColumn("fetched_at", F.timestamp_seconds(F.col("hour") * 3600)) for log in (pages, lookups)))
    assert sorted(map(tuple, found.collect())) == [
        (1, 1, "kora", 1, ["old"], 1), (1, 2, "kora", 1, ["old"], 1), (1, 3, "kora", 1, ["none", "named"], 6),
        (2, 1, None, None, ["---"], None), (2, 2, None, None, ["won"], 4), (3, 1, "kora", 1, ["---"], None), (4, 1, "kora", 2, ["old"], 1)]


def test_genre_counts_by_level(spark, data_dir, study):
    bucket_of, counts, tracks = M.buckets(study["wide"]), Counter(), defaultdict(set)
    for (entity, page, pos), tags in study["enriched"].items():
        if page > 9 or entity not in bucket_of:
            continue
        item_id, artist, title, _ = study["rows"][entity, page, pos]
        bucket = bucket_of[entity]
        units = ((bucket - 1) // 3 + 1, bucket, entity)
        for genre in (M.norm(tag) for tag in tags if M.norm(tag) in study["vocab"]):
            for depth, level in enumerate(("all", "tier", "bucket", "area")):
                unit = (level, *units[:depth], *(None,) * (3 - depth), genre)
                counts[unit] += 1
                tracks[unit].add((item_id, None, None) if item_id else (None, artist, title))
    got = {tuple(row)[:5]: (row.n, row.tracks) for row in jobs.genre_counts_by_level(spark, data_dir).collect()}
    assert got == {unit: (n, len(tracks[unit])) for unit, n in counts.items()}


def test_trend_discoveries(spark, data_dir, study):
    genre_counts = M.entity_genre_counts(study["occurrences"], study["vocab"])
    got = {(row.indicator, row.genre): row for row in jobs.genre_trend_discoveries(spark, data_dir).collect()}
    seen = 0
    for name in ("wide", "panel"):
        areas = {e for e, _ in genre_counts if e in study[name]}
        r = M.correlation(genre_counts, study[name]) if areas else {}
        own = [row for (indicator, _), row in got.items() if indicator == name]
        assert {row.genre for row in own} == set(r)
        tested = sorted((row.p, row.genre) for row in own if row.p is not None)
        for row in own:
            assert (row.p is None) == (row.r is None or len(areas) < 3)
            if row.p is not None:
                no_smaller = [min(1, q * len(tested) / sum(other <= q for other, _ in tested)) for q, _ in tested if q >= row.p]
                assert row.p_adjusted == pytest.approx(min(no_smaller)) and row.p_adjusted >= row.p
        seen += len(own)
    assert seen == len(got)


def test_trends_of_areas_that_lack_an_indicator(spark):
    # Made-up counts: areas with both values, one or none, and rows without an area.
    counts = spark.createDataFrame(
        [(area, genre, 1 + (i * j) % 4) for i, area in enumerate([*"abcdefgh", None], 1) for j, genre in enumerate(("rock", "folk", "ska"), 2) if (i + j) % 4],
        "entity string, genre string, n long")
    values = {name: spark.createDataFrame([(area, float(i * i % 7)) for i, area in enumerate(areas)], "entity string, value double")
              for name, areas in {"wide": [*"abcdexy", None], "panel": [*"hgfedz"], "unknown": ["x"]}.items()}
    got = {(row.indicator, row.genre): row.r for row in trends.genre_trend_discoveries(counts, values).collect()}
    assert got == {(name, row.genre): pytest.approx(row.r) for name, of_areas in values.items()
                   for row in analysis.genre_indicator_correlation(counts, of_areas).collect()}
    n = {(row.entity, row.genre): row.n for row in counts.collect() if row.entity}
    for name in ("wide", "panel"):
        r = M.correlation(n, {row.entity: (row.value, 0) for row in values[name].collect() if row.entity})
        assert {genre: x for (indicator, genre), x in got.items() if indicator == name} == {g: pytest.approx(x[1]) for g, x in r.items()}
    assert not any(indicator == "unknown" for indicator, _ in got)


def test_adjusted_p_values_of_a_known_list(spark):
    p = [0.01, 0.02, 0.03, 0.04, 0.05, 0.05, None, 1.0]
    rows = trends.with_adjusted_p(spark.createDataFrame([("a", i, x) for i, x in enumerate(p)], "f string, i int, p double"), "f")
    got = [row.p_adjusted for row in rows.orderBy("i").collect()]
    assert got[6] is None and [x for x in got if x is not None] == pytest.approx([0.35 / 6] * 6 + [1.0])


def test_p_values_match_the_integral_of_the_distribution():
    import pandas as pd

    for n in (3, 4, 9, 50, 2000):
        for r in (0.01, 0.3, -0.7, 0.97):
            t, degrees = abs(r) * ((n - 2) / (1 - r * r)) ** 0.5, n - 2
            # Student's density with t = sqrt(degrees) tan(angle) is a power of the cosine.
            angle = np.linspace(0, np.pi / 2, 2_000_001)
            density = np.cos(angle) ** (degrees - 1)
            beyond = density[angle >= np.arctan(t / degrees ** 0.5)]
            expected = beyond.sum() / density.sum()
            assert trends.correlation_p_values(pd.Series([r]), pd.Series([n]))[0] == pytest.approx(expected, rel=1e-3, abs=1e-6)
    odd = trends.correlation_p_values(pd.Series([None, 0.5, 1.0, -1.0, 0.0], dtype=float), pd.Series([9, 2, 9, 9, 9]))
    assert odd.isna().tolist() == [True, True, False, False, False] and odd[2:].tolist() == pytest.approx([0, 0, 1])


def test_taste_explained(spark, data_dir, study):
    genre_counts = M.entity_genre_counts(study["occurrences"], study["vocab"])
    genres = sorted({g for _, g in genre_counts})
    expected = {}
    for name in ("wide", "panel"):
        bucket_of = M.buckets(study[name])
        areas = sorted({e for e, _ in genre_counts if e in bucket_of})
        if not areas:
            continue
        taste = np.array([[genre_counts.get((e, g), 0) for g in genres] for e in areas], float)
        taste /= taste.sum(1, keepdims=True)
        tiers = np.array([(bucket_of[e] - 1) // 3 for e in areas])
        centre = np.array([taste[tiers == t].mean(0) for t in tiers])
        total, between = (((x - taste.mean(0)) ** 2).sum() for x in (taste, centre))
        whole = len(areas) > 1 and total >= 1e-12
        expected[name] = (len(areas), pytest.approx(between / total) if whole else None,
                          pytest.approx((len(set(tiers)) - 1) / (len(areas) - 1)) if whole else None)
    assert {row.indicator: tuple(row)[1:] for row in jobs.taste_explained_by_indicators(spark, data_dir).collect()} == expected


def test_indicator_association(spark, data_dir):
    lines = [(line_no, M.fields(line)) for line_no, line in sorted(M.read(data_dir, "index_lines")[["line_no", "line"]].itertuples(index=False))]
    expected = {}
    for year in range(1990, 2018):
        index = {f[1].lower(): float(f[year - 1988]) for _, f in lines if len(f) >= max(3, year - 1987) and f[1].lower() != "country"
                 and re.fullmatch(r"\.*[0-9][0-9.]*", f[year - 1988]) and f[year - 1988].count(".") < 2}
        rate = {e: value for e, (value, _) in M.panel_values(data_dir, str(year)).items()}
        both = sorted(set(index) & set(rate))
        x, y = [index[e] for e in both], [rate[e] for e in both]
        if both:
            varies = len(set(x)) > 1 and len(set(y)) > 1
            expected[year] = (len(both), pytest.approx(np.corrcoef(x, y)[0, 1]) if varies else None)
    assert {row.year: tuple(row)[1:] for row in jobs.indicator_association(spark, data_dir).collect()} == expected


def test_csv_lines_split_as_the_csv_module_does(spark):
    rng = random.Random(12)
    lines = ["".join(rng.choices(['"', '""', ",", "a", "b c", " "], k=rng.randint(1, 12))) for _ in range(3000)]
    got = spark.createDataFrame(list(enumerate(lines)), "i int, line string").select("i", csv_fields(F.col("line")).alias("f"))
    assert {row.i: row.f for row in got.collect()} == {i: next(csv.reader([line])) for i, line in enumerate(lines)}
