"""Request plans, restart bookkeeping and the parallel fetcher."""

from __future__ import annotations

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from chartscope.operators import acquisition
from chartscope.plans import jobs
from chartscope.plans.acquire import acquire_and_profile, acquire_in_runs, stored_answers
from tests import model as M


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


def test_page_plan_and_pending(spark, data_dir):
    wide = M.wide_values(data_dir)
    plan = {(r.entity, r.page) for r in jobs.page_request_plan(spark, data_dir).collect()}
    assert plan == {(e, p) for e in wide for p in range(1, 10)}
    pages = M.read(data_dir, "chart_pages")
    valid, attempts = set(), Counter()
    for row in pages.drop_duplicates("fetch_id").itertuples(index=False):
        key = (M.strip(row.entity).lower(), int(row.page))
        attempts[key] += 1
        if M.chart_tracks(row.body) is not None:
            valid.add(key)
    got = {(r.entity, r.page): r.attempts for r in jobs.pending_page_requests(spark, data_dir).collect()}
    assert got == {k: attempts.get(k, 0) for k in plan - valid}


def test_item_plan_and_pending(spark, data_dir):
    rows = M.chart_rows(data_dir)
    asks = Counter()
    for (entity, page, pos), (item_id, artist, title, _) in rows.items():
        if page <= 9:
            asks[("id", item_id, None, None) if item_id else ("name", None, artist, title)] += 1
    plan = {(r.kind, r.item_id, r.artist, r.title): r.n for r in jobs.item_request_plan(spark, data_dir).collect()}
    assert plan == dict(asks)
    lookups = M.read(data_dir, "track_lookups").drop_duplicates("lookup_id")
    usable, tries = set(), Counter()
    for row in lookups.itertuples(index=False):
        key = M.request_key(row.mbid, row.artist, row.title)
        tries[key] += 1
        if M.lookup_tags(row.body) is not None:
            usable.add(key)
    got = {(r.kind, r.item_id, r.artist, r.title): (r.n, r.attempts)
           for r in jobs.pending_item_requests(spark, data_dir).collect()}
    expected = {}
    for (kind, item_id, artist, title), n in asks.items():
        key = (item_id, artist, title)
        if key not in usable:
            expected[(kind, item_id, artist, title)] = (n, tries.get(key, 0))
    assert got == expected


def test_fetch_responses_turns_failures_into_rows(spark):
    # Made-up requests and a made-up in-process service for the test.
    requests = spark.createDataFrame([("a", "https://svc.test/ok?x=1"), ("b", "https://svc.test/fail")],
                                     "name string, url string")

    def fetch(url):
        if url.endswith("fail"):
            raise ConnectionError("refused")
        return 200, json.dumps({"url": url})

    got = {r.name: (r.status, r.body) for r in acquisition.fetch_responses(requests, fetch, 2).collect()}
    assert got["a"] == (200, '{"url": "https://svc.test/ok?x=1"}')
    assert got["b"][0] == -1 and "refused" in got["b"][1]


def test_request_urls_escape_parameters(spark):
    plan = spark.createDataFrame([("new avalon, rep", 2)], "entity string, page int")
    url = acquisition.page_request_urls(plan, "https://svc.test/?c={entity}&p={page}&l={limit}").first().url
    assert url == "https://svc.test/?c=new%20avalon%2C%20rep&p=2&l=50"


def test_fetch_to_log_calls_each_request_once(spark, scratch_dir):
    # Made-up requests; the made-up service counts its calls in files under the scratch folder.
    import os
    calls = f"{scratch_dir}/calls"
    os.makedirs(calls)
    requests = spark.createDataFrame([(f"https://svc.test/item?i={i}",) for i in range(20)], "url string")

    def fetch(url):
        with open(f"{calls}/{url.rsplit('=', 1)[1]}", "a", encoding="utf-8") as handle:
            handle.write("x")
        return 200, url

    log_path = f"{scratch_dir}/log"
    acquisition.fetch_to_log(requests, fetch, log_path, parallelism=4)
    stored = spark.read.parquet(log_path)
    assert stored.count() == 20 and stored.where("status = 200").count() == 20
    assert sorted(os.listdir(calls)) == sorted(str(i) for i in range(20))
    assert all(open(f"{calls}/{name}").read() == "x" for name in os.listdir(calls))


def test_acquired_answers_are_stored_and_profiled(spark, scratch_dir):
    # A made-up service: two areas chart the same two tracks, a third one's pages fail.
    def fetch(url):
        kind, *key = url.removeprefix("https://svc.test/a%20b/").split("/")
        if kind == "charts":
            if key[0] == "cora":
                return 500, "down"
            tracks = [{"name": "One", "mbid": "m1", "artist": {"name": "Ann"}},
                      {"name": "Two", "mbid": "", "artist": {"name": "Bo"}}] if key[1] == "1" else []
            return 200, json.dumps({"tracks": {"track": tracks}})
        tags = {"m1": ["Rock", "folk"], "Bo": ["rock"]}[key[0]]
        return 200, json.dumps({"track": {"toptags": {"tag": [{"name": tag} for tag in tags]}}})

    base = "https://svc.test/a%20b"
    values = spark.createDataFrame([("avalon", 0.1), ("bree", 0.2), ("cora", 0.3)], "entity string, value double")
    vocab = spark.createDataFrame([("rock",), ("folk",)], "genre string")
    profile = acquire_and_profile(
        values, vocab,
        lambda requests: acquisition.fetch_responses(
            acquisition.page_request_urls(requests, base + "/charts/{entity}/{page}"), fetch),
        lambda requests: acquisition.fetch_responses(
            acquisition.item_request_urls(requests, base + "/id/{item_id}", base + "/name/{artist}/{title}"), fetch),
        f"{scratch_dir}/log")
    assert {(r.bucket, r.genre): r.n for r in profile.collect()} == {
        (1, "rock"): 2, (1, "folk"): 1, (2, "rock"): 2, (2, "folk"): 1, (3, None): None}
    pages = spark.read.parquet(f"{scratch_dir}/log/chart_pages.parquet")
    assert pages.count() == 27 == pages.select("fetch_id").distinct().count()
    lookups = spark.read.parquet(f"{scratch_dir}/log/track_lookups.parquet")
    assert {(r.mbid, r.artist, r.title) for r in lookups.collect()} == {("m1", None, None), (None, "Bo", "Two")}
    assert lookups.count() == 2


def test_stopped_acquisition_asks_for_nothing_twice(spark, scratch_dir):
    # A made-up service that notes every request; it breaks down once, before a request arrives.
    values = spark.createDataFrame([("avalon", 0.1), ("bree", 0.2)], "entity string, value double")
    page = json.dumps({"tracks": {"track": [{"name": f"Song {i}", "mbid": "", "artist": {"name": "Ann"}} for i in range(30)]}})
    tags = json.dumps({"track": {"toptags": {"tag": [{"name": "rock"}]}}})
    asked, calls = [], []

    def service(body):
        def answer(requests):
            calls.append(body)
            if len(calls) == 3:
                raise ConnectionError("down")
            rows = requests.drop("number", "n").collect()
            asked.extend(rows)
            status = 500 if "avalon" in str(rows[:1]) else 200  # a failed answer is an answer too
            return requests.withColumns({"status": F.lit(status), "body": F.lit(body), "fetched_at": F.timestamp_seconds(F.lit(0))})
        return answer

    def run(most=None):
        return acquire_in_runs(values, service(page), service(tags), f"{scratch_dir}/log", runs=4, most_runs=most)

    assert not run(2)
    before = stored_answers(spark, f"{scratch_dir}/log", "chart_pages").count()
    with pytest.raises(ConnectionError):
        run()
    assert 0 < before == stored_answers(spark, f"{scratch_dir}/log", "chart_pages").count() < 18
    assert not run(3) and run() and run()
    pages, lookups = (stored_answers(spark, f"{scratch_dir}/log", log).collect() for log in ("chart_pages", "track_lookups"))
    assert {(row.entity, row.page) for row in pages} == {(e, p) for e in ("avalon", "bree") for p in range(1, 10)}
    assert {row.title for row in lookups} == {f"Song {i}" for i in range(30)}
    assert len(asked) == len(set(asked)) == len(pages) + len(lookups) == 48
    assert len({row.fetch_id for row in pages}) == 18 and len({row.lookup_id for row in lookups}) == 30
