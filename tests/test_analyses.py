"""Reports and analyses against brute-force versions built from the plain-Python model."""

from __future__ import annotations

import hashlib
import math
from collections import Counter, defaultdict

import pytest

from chartscope.plans import jobs
from tests import model as M


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def ctx(data_dir):
    vocab = M.vocabulary(data_dir)
    wide = M.wide_values(data_dir)
    panel = M.panel_values(data_dir)
    enriched = M.enriched(data_dir)
    occ = M.occurrences(enriched)
    prof = M.profile(wide, enriched, vocab)
    return {"vocab": vocab, "wide": wide, "panel": panel, "enriched": enriched, "occ": occ,
            "egc": M.entity_genre_counts(occ, vocab), "profile": prof, "tiers": M.tier_table(prof),
            "buckets": M.buckets(wide)}


def approx(a, b, tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=tol, abs_tol=tol)


def test_tag_occurrences_and_counts(spark, data_dir, ctx):
    got = sorted(tuple(r) for r in jobs.tag_occurrences(spark, data_dir).collect())
    assert got == sorted(ctx["occ"])
    pages = Counter((e, p, t) for e, p, _, _, t, _ in ctx["occ"])
    assert {(r.entity, r.page, r.tag): r.n for r in jobs.page_tag_counts(spark, data_dir).collect()} == dict(pages)
    bucket_of = ctx["buckets"]
    per_bucket = Counter((bucket_of[e], t) for e, _, _, _, t, _ in ctx["occ"] if e in bucket_of)
    assert {(r.bucket, r.tag): r.n for r in jobs.bucket_tag_counts(spark, data_dir).collect()} == dict(per_bucket)
    merged = Counter()
    for (b, t), n in per_bucket.items():
        merged[(b, M.norm(t))] += n
    assert {(r.bucket, r.norm): r.n for r in jobs.merge_tag_variants(spark, data_dir).collect()} == dict(merged)
    kept = {k: n for k, n in merged.items() if k[1] in ctx["vocab"]}
    assert {(r.bucket, r.genre): r.n for r in jobs.keep_vocabulary_terms(spark, data_dir).collect()} == kept
    filled = {(r.bucket, r.genre): r.n for r in jobs.fill_vocabulary(spark, data_dir).collect()}
    assert len(filled) == len(set(bucket_of.values())) * len(ctx["vocab"])
    assert {k: n for k, n in filled.items() if n} == kept


def test_entity_reports(spark, data_dir, ctx):
    egc = ctx["egc"]
    assert {(r.entity, r.genre): r.n for r in jobs.entity_genre_counts(spark, data_dir).collect()} == egc
    totals = Counter()
    for (e, _), n in egc.items():
        totals[e] += n
    expected = {}
    for e in totals:
        items = sorted(((g, n) for (ee, g), n in egc.items() if ee == e), key=lambda x: (-x[1], x[0]))[:3]
        for rnk, (g, n) in enumerate(items, start=1):
            expected[(e, rnk)] = (g, n, n * 100 / totals[e])
    got = {(r.entity, r.rnk): (r.genre, r.n, r.pct) for r in jobs.entity_top_genres(spark, data_dir).collect()}
    assert got.keys() == expected.keys()
    assert all(got[k][:2] == expected[k][:2] and approx(got[k][2], expected[k][2]) for k in got)


@pytest.mark.parametrize("side", ["wide", "panel"])
def test_correlations(spark, data_dir, ctx, side):
    expected = M.correlation(ctx["egc"], ctx[side])
    got = {r.genre: (r.entities, r.r) for r in getattr(jobs, f"{side}_genre_indicator_correlation")(spark, data_dir).collect()}
    assert got.keys() == expected.keys()
    for g, (n, r) in expected.items():
        assert got[g][0] == n and approx(got[g][1], r, 1e-7)


@pytest.mark.parametrize("side", ["wide", "panel"])
def test_tier_reports(spark, data_dir, ctx, side):
    prefix = "" if side == "wide" else "panel_"
    table = ctx["tiers"] if side == "wide" else M.tier_table(M.profile(ctx["panel"], ctx["enriched"], ctx["vocab"]))
    totals = Counter()
    for (t, _), (n, _, _) in table.items():
        totals[t] += n
    if side == "wide":
        assert {r.tier: r.total for r in jobs.tier_totals(spark, data_dir).collect()} == dict(totals)
        union = {g for (t, g), (_, _, k) in table.items() if k <= 10}
        assert {r.genre for r in jobs.top_genre_union(spark, data_dir).collect()} == union
    diversity = {r.tier: (r.genres, r.total)
                 for r in getattr(jobs, f"{prefix}tier_diversity")(spark, data_dir).collect()}
    assert diversity == {t: (sum(1 for (tt, _) in table if tt == t), totals[t]) for t in totals}
    heard = defaultdict(list)
    for (t, g), (n, _, _) in table.items():
        heard[g].append((t, n))
    exclusive = {g: v[0] for g, v in heard.items() if len(v) == 1}
    got = {r.genre: (r.tier, r.n) for r in getattr(jobs, f"{prefix}tier_exclusive_genres")(spark, data_dir).collect()}
    assert got == exclusive
    high = max(t for t, _ in table)
    shift = {}
    for g in {g for (t, g) in table if t in (1, high)}:
        lo, hi = table.get((1, g)), table.get((high, g))
        shift[g] = (lo and lo[2], hi and hi[2], lo[2] - hi[2] if lo and hi else None)
    got = {r.genre: (r.rnk_low, r.rnk_high, r.shift)
           for r in getattr(jobs, f"{prefix}genre_rank_shift")(spark, data_dir).collect()}
    assert got == shift


def test_tag_quality_reports(spark, data_dir, ctx):
    occ, vocab = ctx["occ"], ctx["vocab"]
    unmatched = defaultdict(lambda: [0, set()])
    variants = Counter()
    for e, _, _, _, t, n in occ:
        if n in vocab:
            variants[(n, t)] += 1
        else:
            unmatched[n][0] += 1
            unmatched[n][1].add(e)
    got = {r.norm: (r.n, r.entities) for r in jobs.unmatched_tag_frequency(spark, data_dir).collect()}
    assert got == {k: (v[0], len(v[1])) for k, v in unmatched.items()}
    assert {(r.genre, r.tag): r.n for r in jobs.tag_spelling_variants(spark, data_dir).collect()} == dict(variants)
    bucket_of = ctx["buckets"]
    cov = defaultdict(lambda: [0, 0, 0])
    for e, _, _, _, t, n in occ:
        if e in bucket_of:
            c = cov[bucket_of[e]]
            c[0] += 1
            c[1] += n in vocab
            c[2] += t == "---"
    got = {r.bucket: (r.occurrences, r.matched, r.placeholder, r.coverage)
           for r in jobs.vocabulary_coverage_by_bucket(spark, data_dir).collect()}
    assert got == {b: (c[0], c[1], c[2], c[1] / c[0]) for b, c in cov.items()}


def test_join_and_log_reports(spark, data_dir, ctx):
    rows = M.chart_rows(data_dir)
    charted = {e for (e, p, _) in rows if p <= 9}
    wide = set(ctx["wide"])
    got = {(r.entity, r.side) for r in jobs.entity_match_report(spark, data_dir).collect()}
    assert got == {(e, "no_charts") for e in wide - charted} | {(e, "no_value") for e in charted - wide}

    reach = defaultdict(lambda: [0, set(), set()])
    for (e, p, _), (item_id, artist, title, _) in rows.items():
        if p > 9:
            continue
        key = ("id", item_id, None, None) if item_id else ("name", None, artist, title)
        reach[key][0] += 1
        reach[key][1].add(e)
        if e in ctx["buckets"]:
            reach[key][2].add(ctx["buckets"][e])
    got = {(r.kind, r.item_id, r.artist, r.title): (r.rows, r.entities, r.buckets)
           for r in jobs.track_reach_by_bucket(spark, data_dir).collect()}
    assert got == {k: (v[0], len(v[1]), len(v[2])) for k, v in reach.items()}

    lookups = M.read(data_dir, "track_lookups")
    outcome_of = {r.lookup_id: r.reason for r in jobs.quarantine_track_lookups(spark, data_dir).collect()}
    per = defaultdict(lambda: [set(), set()])
    for row in lookups.itertuples(index=False):
        o = "usable" if M.lookup_tags(row.body) is not None else outcome_of[row.lookup_id]
        per[o][0].add(row.lookup_id)
        per[o][1].add(M.request_key(row.mbid, row.artist, row.title))
    got = {r.outcome: (r.lookups, r.keys) for r in jobs.lookup_outcomes(spark, data_dir).collect()}
    assert got == {o: (len(v[0]), len(v[1])) for o, v in per.items()}


def test_joint_profile(spark, data_dir, ctx):
    a, b = M.buckets(ctx["wide"], k=2), M.buckets(ctx["panel"], k=2)
    counts = Counter()
    for (e, g), n in ctx["egc"].items():
        if e in a and e in b:
            counts[(a[e], b[e], g)] += n
    cell_total = Counter()
    for (x, y, _), n in counts.items():
        cell_total[(x, y)] += n
    got = {(r.bucket_a, r.bucket_b, r.genre): (r.n, r.pct) for r in jobs.joint_indicator_profile(spark, data_dir).collect()}
    assert got.keys() == counts.keys()
    assert all(got[k][0] == n and approx(got[k][1], n * 100 / cell_total[k[:2]]) for k, n in counts.items())


def test_approximations_meet_their_bounds(spark, data_dir, ctx):
    values = sorted(v for v, _ in ctx["wide"].values())
    n = len(values)
    cuts = sorted((r.cut, r.value) for r in jobs.approx_bucket_bounds(spark, data_dir).collect())
    assert [c for c, _ in cuts] == list(range(1, 15))
    assert all(a[1] <= b[1] for a, b in zip(cuts, cuts[1:]))
    for j, v in cuts:
        below = sum(1 for x in values if x <= v)
        ties = sum(1 for x in values if x == v)
        assert j * n / 15 - 0.01 * n <= below <= j * n / 15 + 0.01 * n + ties
    bucket_of = ctx["buckets"]
    per_tier = defaultdict(set)
    per_bucket = defaultdict(Counter)
    for e, _, _, _, _, nm in ctx["occ"]:
        if e in bucket_of:
            per_tier[(bucket_of[e] - 1) // 3 + 1].add(nm)
            per_bucket[bucket_of[e]][nm] += 1
    for r in jobs.approx_distinct_tags_per_tier(spark, data_dir).collect():
        assert abs(r.distinct_tags - len(per_tier[r.tier])) <= 0.05 * len(per_tier[r.tier])
    got = {(r.bucket, r.norm): r.n for r in jobs.approx_top_tags_per_bucket(spark, data_dir).collect()}
    for b, counter in per_bucket.items():
        total = sum(counter.values())
        for nm, c in counter.items():
            if c >= 0.01 * total:
                assert abs(got[(b, nm)] - c) <= 0.005 * total
            if c < 0.005 * total:
                assert (b, nm) not in got


def test_cooccurrence_and_components(spark, data_dir, ctx):
    vocab = ctx["vocab"]
    pairs = Counter()
    for key, (tags, lookup_id) in M.item_tags(data_dir).items():
        if lookup_id is None:
            continue
        genres = sorted({M.norm(t) for t in tags if M.norm(t) in vocab})
        for i, a in enumerate(genres):
            for b in genres[i + 1:]:
                pairs[(a, b)] += 1
    got = {(r.genre_a, r.genre_b): r.items for r in jobs.genre_cooccurrence_pairs(spark, data_dir).collect()}
    assert got == dict(pairs)
    parent = {}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for (a, b), n in pairs.items():
        if n >= 5:
            parent.setdefault(a, a)
            parent.setdefault(b, b)
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    comp = {g: find(g) for g in parent}
    size = Counter(comp.values())
    got = {r.genre: (r.component, r.size) for r in jobs.genre_cooccurrence_components(spark, data_dir).collect()}
    assert got == {g: (c, size[c]) for g, c in comp.items()}


def test_regression_is_useful_on_held_out_areas(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    got = jobs.indicator_from_genre_shares(spark, data_dir).collect()
    assert got
    for r in got:
        assert int(hashlib.sha256(r.entity.encode()).hexdigest(), 16) % 5 == 0
        assert math.isfinite(r.predicted)
    mean = sum(r.value for r in got) / len(got)
    ss_res = sum((r.value - r.predicted) ** 2 for r in got)
    ss_tot = sum((r.value - mean) ** 2 for r in got)
    assert 1 - ss_res / ss_tot >= 0.1


def test_permutation_p_values(spark, data_dir, ctx):
    expected = M.correlation(ctx["egc"], ctx["wide"])
    got = {r.genre: r for r in jobs.genre_correlation_significance(spark, data_dir).collect()}
    assert got.keys() == expected.keys()
    for g, (_, r) in expected.items():
        row = got[g]
        assert approx(row.r, r, 1e-7)
        if r is not None:
            assert 1 / 200 <= row.p_value <= 1
    strongest = max((g for g in expected if expected[g][1] is not None), key=lambda g: abs(expected[g][1]))
    assert got[strongest].p_value <= 0.05


def test_clusters_cover_every_area(spark, data_dir, ctx):
    rows = jobs.entity_genre_clusters(spark, data_dir).collect()
    areas = {e for (e, _) in ctx["egc"]}
    assert sum(r.areas for r in rows) == len(areas)
    per_cluster = defaultdict(float)
    for r in rows:
        per_cluster[r.cluster] += r.pct
    assert all(approx(v, 100.0, 1e-6) for v in per_cluster.values())


def test_genre_share_trend(spark, data_dir, ctx):
    table = ctx["tiers"]
    tiers = sorted({t for t, _ in table})
    mean_t = sum(tiers) / len(tiers)
    stt = sum((t - mean_t) ** 2 for t in tiers)
    got = {r.genre: r for r in jobs.genre_share_trend(spark, data_dir).collect()}
    genres = {g for _, g in table}
    assert got.keys() == genres
    for g in genres:
        pcts = [table[(t, g)][1] if (t, g) in table else 0.0 for t in tiers]
        slope = sum((t - mean_t) * p for t, p in zip(tiers, pcts)) / stt
        assert approx(got[g].slope, slope, 1e-7)
        assert approx(got[g].pct_lowest_tier, pcts[0]) and approx(got[g].pct_highest_tier, pcts[-1])


def test_bucket_genre_shares(spark, data_dir, ctx):
    prof = ctx["profile"]
    totals = Counter()
    for (b, g), (_, _, n) in prof.items():
        if g is not None:
            totals[b] += n
    expected = {(b, g): (lo, hi, n, n * 100 / totals[b]) for (b, g), (lo, hi, n) in prof.items() if g is not None}
    got = {(r.bucket, r.genre): (r.lo, r.hi, r.n, r.pct) for r in jobs.bucket_genre_shares(spark, data_dir).collect()}
    assert got.keys() == expected.keys()
    assert all(got[k][:3] == expected[k][:3] and approx(got[k][3], expected[k][3]) for k in got)
