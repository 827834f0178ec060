"""Quarantines, outcome summaries and tag lists against the plain-Python model."""

from __future__ import annotations

from collections import Counter

import pytest

from chartscope.plans import jobs
from tests import model as M


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


def test_chart_quarantine_and_outcomes(spark, data_dir):
    pages = M.read(data_dir, "chart_pages")
    once = pages.drop_duplicates("fetch_id")
    reasons = {r.fetch_id: M.chart_failure_reason(r.body) for r in once.itertuples(index=False)}
    got = {r.fetch_id: r.reason for r in jobs.quarantine_chart_pages(spark, data_dir).collect()}
    assert got == {k: v for k, v in reasons.items() if v}
    copies = Counter(pages["fetch_id"])
    expected = Counter()
    extra = Counter()
    for r in once.itertuples(index=False):
        key = (int(r.status), reasons[r.fetch_id] or "valid")
        expected[key] += 1
        extra[key] += copies[r.fetch_id] - 1
    got = {(r.status, r.outcome): (r.fetches, r.copies) for r in jobs.chart_fetch_outcomes(spark, data_dir).collect()}
    assert got == {k: (expected[k], extra[k]) for k in expected}


def test_lookup_quarantine_and_tag_lists(spark, data_dir):
    lookups = M.read(data_dir, "track_lookups").drop_duplicates("lookup_id")
    reasons = {r.lookup_id: M.lookup_failure_reason(r.body) for r in lookups.itertuples(index=False)}
    got = {r.lookup_id: r.reason for r in jobs.quarantine_track_lookups(spark, data_dir).collect()}
    assert got == {k: v for k, v in reasons.items() if v}
    lists = {r.lookup_id: list(r.tags) for r in jobs.item_tag_lists(spark, data_dir).collect()}
    assert lists == {r.lookup_id: (M.lookup_tags(r.body) or ["---"]) for r in lookups.itertuples(index=False)}


def _label_number(x: float) -> str:
    from decimal import ROUND_HALF_UP, Decimal
    text = format(Decimal(repr(x)).quantize(Decimal("0.001"), rounding=ROUND_HALF_UP), "f")
    return text.rstrip("0").rstrip(".") if "." in text else text


@pytest.mark.parametrize("side", ["wide", "panel"])
def test_tier_labels_and_ranges(spark, data_dir, side):
    values = M.wide_values(data_dir) if side == "wide" else M.panel_values(data_dir)
    bucket_of = M.buckets(values)
    bounds = {}
    for e, b in bucket_of.items():
        lo, hi = bounds.get(b, (values[e][0], values[e][0]))
        bounds[b] = (min(lo, values[e][0]), max(hi, values[e][0]))
    if side == "panel":
        got = {r.bucket: (r.lo, r.hi, r.entities) for r in jobs.panel_bucket_ranges(spark, data_dir).collect()}
        sizes = Counter(bucket_of.values())
        assert got == {b: (lo, hi, sizes[b]) for b, (lo, hi) in bounds.items()}
    tiers = {}
    for b, (lo, hi) in bounds.items():
        t = (b - 1) // 3 + 1
        cur = tiers.get(t, (lo, hi))
        tiers[t] = (min(cur[0], lo), max(cur[1], hi))
    job = jobs.tier_labels if side == "wide" else jobs.panel_tier_labels
    got = {r.tier: r.label for r in job(spark, data_dir).collect()}
    assert got == {t: f"Group {t}: range {_label_number(lo)}-{_label_number(hi)}" for t, (lo, hi) in tiers.items()}


def test_drop_report(spark, data_dir):
    lines = M.read(data_dir, "index_lines")
    reasons = Counter()
    kept = []
    for line_no, line in lines[["line_no", "line"]].itertuples(index=False):
        f = M.fields(line)
        if len(f) < 3:
            reasons["short_line"] += 1
        elif f[1].lower() == "country":
            reasons["header"] += 1
        else:
            text = f[-1].replace(".", "")
            try:
                ok = text != "" and all("0" <= c <= "9" for c in text) and float(f[-1]) is not None
            except ValueError:
                ok = False
            if ok:
                kept.append(f[1].lower())
            else:
                reasons["not_numeric"] += 1
    reasons["superseded"] = len(kept) - len(set(kept))
    got = {r.reason: r.lines for r in jobs.indicator_drop_report(spark, data_dir).collect()}
    assert got == {k: v for k, v in reasons.items() if v or k == "superseded"}
