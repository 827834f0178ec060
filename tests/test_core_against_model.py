"""The core jobs against the plain-Python model, on real-sized and on deliberately odd tables."""

from __future__ import annotations

import pytest

from chartscope.plans import jobs
from tests import model as M


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def expected(data_dir):
    vocab = M.vocabulary(data_dir)
    wide = M.wide_values(data_dir)
    panel = M.panel_values(data_dir)
    enriched = M.enriched(data_dir)
    return {"vocab": vocab, "wide": wide, "panel": panel, "enriched": enriched,
            "chart_rows": M.chart_rows(data_dir), "item_tags": M.item_tags(data_dir),
            "wide_profile": M.profile(wide, enriched, vocab),
            "panel_profile": M.profile(panel, enriched, vocab)}


def test_vocabulary(spark, data_dir, expected):
    got = {r.genre for r in jobs.clean_genre_vocabulary(spark, data_dir).collect()}
    assert got == set(expected["vocab"])
    assert all(g == g.lower() and "-" not in g and "/" not in g and g == g.strip() for g in got)


def test_indicator_values(spark, data_dir, expected):
    wide = {r.entity: (r.value, r.line_no) for r in jobs.wide_indicator_values(spark, data_dir).collect()}
    panel = {r.entity: (r.value, r.line_no) for r in jobs.panel_indicator_values(spark, data_dir).collect()}
    assert wide == expected["wide"]
    assert panel == expected["panel"]


def test_chart_rows(spark, data_dir, expected):
    got = {(r.entity, r.page, r.pos): (r.item_id, r.artist, r.title, r.fetch_id)
           for r in jobs.chart_rows(spark, data_dir).collect()}
    assert got == expected["chart_rows"]


def test_item_tags(spark, data_dir, expected):
    got = {(r.item_id, r.artist, r.title): (list(r.tags), r.lookup_id)
           for r in jobs.item_tags(spark, data_dir).collect()}
    assert got == {k: (list(v[0]), v[1]) for k, v in expected["item_tags"].items()}


def test_enriched_rows_keep_every_chart_row(spark, data_dir, expected):
    got = {(r.entity, r.page, r.pos): list(r.tags)
           for r in jobs.enriched_chart_rows(spark, data_dir).collect()}
    assert got == expected["enriched"]


@pytest.mark.parametrize("side", ["wide", "panel"])
def test_profiles_tiers_and_matrix(spark, data_dir, expected, side):
    prof = expected[f"{side}_profile"]
    profile_job = getattr(jobs, f"{side}_indicator_genre_profile")
    got = {(r.bucket, r.genre): (r.lo, r.hi, r.n) for r in profile_job(spark, data_dir).collect()}
    assert got == prof

    table, bounds = M.tier_table(prof), M.tier_bounds(prof)
    tiers_got = {(r.tier, r.genre): (r.lo, r.hi, r.n, round(r.pct, 9), r.rnk)
                 for r in getattr(jobs, f"{side}_tier_comparison")(spark, data_dir).collect()}
    assert tiers_got == {(t, g): (bounds[t][0], bounds[t][1], n, round(p, 9), k)
                         for (t, g), (n, p, k) in table.items() if k <= 15}

    matrix = {r.genre: tuple(round(x, 9) for x in r[1:])
              for r in getattr(jobs, f"{side}_share_matrix")(spark, data_dir).collect()}
    top = {g for (t, g), (_, _, k) in table.items() if k <= 10}
    assert matrix == {g: tuple(round(table[(t, g)][1], 9) if (t, g) in table and table[(t, g)][2] <= 10
                               else 0.0 for t in range(1, 6)) for g in top}


def test_reports_round_trip(spark, data_dir, expected):
    got = {(r.bucket, r.genre): (r.lo, r.hi, r.n) for r in jobs.read_bucket_reports(spark, data_dir).collect()}
    assert got == expected["wide_profile"]


def test_report_lines_follow_vocabulary_order(spark, data_dir, expected):
    lines = jobs.write_bucket_reports(spark, data_dir).collect()
    order = expected["vocab"]
    by_bucket: dict[int, list] = {}
    for r in lines:
        by_bucket.setdefault(r.bucket, []).append((r.line_no, r.text))
    for bucket, rows in by_bucket.items():
        rows.sort()
        assert [n for n, _ in rows] == list(range(1, len(rows) + 1))
        assert ":" not in rows[0][1]
        genres = [t.rsplit(":", 1)[0] for _, t in rows[1:]]
        assert genres == sorted(genres, key=lambda g: order[g])
