"""A slow, single-process model of the study in plain Python, used only by the tests.

It reads the raw tables with pandas and implements each step with Python's csv and json
modules and dictionaries, independently of the Spark code, so that the two can be compared
on small tables.
"""

from __future__ import annotations

import csv
import json
import math
from collections import Counter, defaultdict

import pandas as pd

PLACEHOLDER = "---"


def read(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def fields(line: str) -> list[str]:
    return next(csv.reader([line]))


def strip(text: str) -> str:
    return text.strip(" \t\r\n")


def norm(tag: str) -> str:
    return tag.replace("-", " ").lower()


def vocabulary(data_dir: str) -> dict[str, tuple[int, int]]:
    """term -> (line_no, piece) of its first appearance."""
    out: dict[str, tuple[int, int]] = {}
    for line_no, line in sorted(read(data_dir, "genre_lines")[["line_no", "line"]].itertuples(index=False)):
        for piece, raw in enumerate(line.replace("-", " ").lower().split("/")):
            term = strip(raw)
            if term and term not in out:
                out[term] = (line_no, piece)
    return out


def _unsigned_digits(text: str) -> bool:
    t = text.replace(".", "")
    return t != "" and all("0" <= c <= "9" for c in t)


def wide_values(data_dir: str) -> dict[str, tuple[float, int]]:
    best: dict[str, tuple[float, int]] = {}
    for line_no, line in read(data_dir, "index_lines")[["line_no", "line"]].itertuples(index=False):
        f = fields(line)
        if len(f) < 3 or f[1].lower() == "country":
            continue
        text = f[-1]
        if not _unsigned_digits(text):
            continue
        try:
            value = float(text)
        except ValueError:
            continue
        entity = f[1].lower()
        if entity not in best or line_no > best[entity][1]:
            best[entity] = (value, line_no)
    return best


def _decimal(text: str):
    import re
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text):
        return None
    value = float(text)
    return value if math.isfinite(value) else None


def panel_rows(data_dir: str) -> list[tuple]:
    out = []
    for line_no, line in read(data_dir, "panel_lines")[["line_no", "line"]].itertuples(index=False):
        f = fields(line)
        if len(f) < 4:
            continue
        out.append((line_no, f[0], f[1], f[2], _decimal(f[3])))
    return out


def panel_values(data_dir: str, period: str = "2017") -> dict[str, tuple[float, int]]:
    best: dict[str, tuple[float, int]] = {}
    for line_no, entity, code, per, value in panel_rows(data_dir):
        if per != period or code == "" or value is None:
            continue
        e = entity.lower()
        if e not in best or line_no > best[e][1]:
            best[e] = (value, line_no)
    return best


def chart_tracks(body):
    try:
        doc = json.loads(body)
    except (TypeError, ValueError):
        return None
    if not isinstance(doc, dict) or not isinstance(doc.get("tracks"), dict):
        return None
    track = doc["tracks"].get("track")
    return track if isinstance(track, list) else None


def chart_rows(data_dir: str) -> dict[tuple, tuple]:
    """(entity, page, pos) -> (item_id, artist, title, fetch_id)."""
    pages = read(data_dir, "chart_pages")
    best: dict[tuple, tuple] = {}
    for row in pages.itertuples(index=False):
        tracks = chart_tracks(row.body)
        if tracks is None:
            continue
        key = (strip(row.entity).lower(), int(row.page))
        order = (row.fetched_at, row.fetch_id)
        if key not in best or order > best[key][0]:
            best[key] = (order, row.fetch_id, tracks)
    out = {}
    for (entity, page), (_, fetch_id, tracks) in best.items():
        for pos, t in enumerate(tracks, start=1):
            mbid = t.get("mbid")
            item_id = mbid.replace('"', "") if isinstance(mbid, str) else ""
            artist = (t.get("artist") or {}).get("name")
            out[(entity, page, pos)] = (item_id, artist, t.get("name"), int(fetch_id))
    return out


def lookup_tags(body):
    try:
        doc = json.loads(body)
    except (TypeError, ValueError):
        return None
    track = doc.get("track") if isinstance(doc, dict) else None
    if not isinstance(track, dict) or not isinstance(track.get("toptags"), dict):
        return None
    tag = track["toptags"].get("tag")
    if not isinstance(tag, list):
        return None
    names = [e["name"] for e in tag if isinstance(e, dict) and isinstance(e.get("name"), str)]
    return names or None


def request_key(mbid, artist, title):
    clean = mbid.replace('"', "") if isinstance(mbid, str) else None
    if clean:
        return (clean, None, None)
    return (None, artist, title)


def item_tags(data_dir: str) -> dict[tuple, tuple]:
    """request key -> (tags, lookup_id or None)."""
    lookups = read(data_dir, "track_lookups")
    best: dict[tuple, tuple] = {}
    for row in lookups.itertuples(index=False):
        key = request_key(row.mbid, row.artist, row.title)
        tags = lookup_tags(row.body)
        best.setdefault(key, None)
        if tags is None:
            continue
        order = (row.fetched_at, row.lookup_id)
        if best[key] is None or order > best[key][0]:
            best[key] = (order, tags, int(row.lookup_id))
    return {k: ((v[1], v[2]) if v else ([PLACEHOLDER], None)) for k, v in best.items()}


def enriched(data_dir: str) -> dict[tuple, list[str]]:
    rows = chart_rows(data_dir)
    cat = item_tags(data_dir)
    out = {}
    for key, (item_id, artist, title, _) in rows.items():
        req = (item_id, None, None) if item_id != "" else (None, artist, title)
        out[key] = cat[req][0] if req in cat else [PLACEHOLDER]
    return out


def buckets(values: dict[str, tuple[float, int]], k: int = 15, sizing: str = "floor") -> dict[str, int]:
    ordered = sorted(values, key=lambda e: (values[e][0], e))
    n = len(ordered)
    size = max(1, n // k if sizing == "floor" else math.ceil(n / k))
    return {e: min(i // size + 1, k) for i, e in enumerate(ordered)}


def profile(values, enriched_rows, vocab, k: int = 15, max_pages: int = 9) -> dict[tuple, tuple]:
    """(bucket, genre or None) -> (lo, hi, n or None)."""
    bucket_of = buckets(values, k)
    bounds: dict[int, list[float]] = defaultdict(list)
    for e, b in bucket_of.items():
        bounds[b].append(values[e][0])
    counts: Counter = Counter()
    for (entity, page, _), tag_list in enriched_rows.items():
        if page > max_pages or entity not in bucket_of:
            continue
        for tag in tag_list:
            if norm(tag) in vocab:
                counts[(bucket_of[entity], norm(tag))] += 1
    out = {}
    for b, vals in bounds.items():
        lo, hi = min(vals), max(vals)
        genres = [(g, n) for (bb, g), n in counts.items() if bb == b]
        if not genres:
            out[(b, None)] = (lo, hi, None)
        for g, n in genres:
            out[(b, g)] = (lo, hi, n)
    return out


def tier_table(prof: dict[tuple, tuple], per_tier: int = 3) -> dict[tuple, tuple]:
    """(tier, genre) -> (n, pct, rnk) over all genres."""
    counts: Counter = Counter()
    for (b, g), (_, _, n) in prof.items():
        if g is not None:
            counts[((b - 1) // per_tier + 1, g)] += n
    out = {}
    for tier in sorted({t for t, _ in counts}):
        items = sorted(((g, n) for (t, g), n in counts.items() if t == tier), key=lambda x: (-x[1], x[0]))
        total = sum(n for _, n in items)
        for rnk, (g, n) in enumerate(items, start=1):
            out[(tier, g)] = (n, float(n) * 100 / total, rnk)
    return out


def tier_bounds(prof: dict[tuple, tuple], per_tier: int = 3) -> dict[int, tuple]:
    out: dict[int, tuple] = {}
    for (b, _), (lo, hi, _) in prof.items():
        t = (b - 1) // per_tier + 1
        cur = out.get(t)
        out[t] = (lo, hi) if cur is None else (min(cur[0], lo), max(cur[1], hi))
    return out


def occurrences(enriched_rows, max_pages: int = 9):
    """(entity, page, pos, tag_pos, tag, norm) of the first pages."""
    out = []
    for (entity, page, pos), tag_list in enriched_rows.items():
        if page <= max_pages:
            for i, tag in enumerate(tag_list, start=1):
                out.append((entity, page, pos, i, tag, norm(tag)))
    return out


def entity_genre_counts(occ, vocab) -> dict[tuple, int]:
    counts: Counter = Counter()
    for entity, _, _, _, _, n in occ:
        if n in vocab:
            counts[(entity, n)] += 1
    return dict(counts)


def correlation(genre_counts: dict[tuple, int], values: dict[str, tuple[float, int]]) -> dict[str, tuple]:
    """genre -> (entities, r) over areas with a value and a genre, zero-filled shares."""
    totals: Counter = Counter()
    for (e, _), n in genre_counts.items():
        totals[e] += n
    areas = sorted(e for e in totals if e in values)
    ys = [values[e][0] for e in areas]
    genres = sorted({g for (e, g) in genre_counts if e in values})
    out = {}
    my = sum(ys) / len(ys)
    for g in genres:
        xs = [genre_counts.get((e, g), 0) / totals[e] for e in areas]
        mx = sum(xs) / len(xs)
        sxy = sum((x - mx) * (y - my) for x, y in zip(xs, ys))
        sxx = sum((x - mx) ** 2 for x in xs)
        syy = sum((y - my) ** 2 for y in ys)
        r = sxy / math.sqrt(sxx * syy) if sxx > 0 and syy > 0 else None
        out[g] = (sum(1 for e in areas if (e, g) in genre_counts), r)
    return out


def chart_failure_reason(body):
    """Why a chart body is unusable, or None when it is valid."""
    if body is None or body.strip(" \t\r\n") == "":
        return "empty"
    try:
        doc = json.loads(body)
    except ValueError:
        return "not_json"
    if isinstance(doc, dict) and "error" in doc:
        return "error"
    return None if chart_tracks(body) is not None else "no_tracks"


def lookup_failure_reason(body):
    """Why a lookup body gives no usable tags, or None when it does."""
    if body is None or body.strip(" \t\r\n") == "":
        return "empty"
    try:
        doc = json.loads(body)
    except ValueError:
        return "not_json"
    if isinstance(doc, dict) and "error" in doc:
        return "error"
    track = doc.get("track") if isinstance(doc, dict) else None
    if not isinstance(track, dict):
        return "no_track"
    top = track.get("toptags")
    tag = top.get("tag") if isinstance(top, dict) else None
    if tag is None:
        return "no_toptags"
    if not isinstance(tag, list):
        return "bad_tags"
    return None if lookup_tags(body) is not None else "no_tags"
