"""Streams end with the same tables as the batch jobs, also after a stop and a restart."""

from __future__ import annotations

import json
from collections import Counter
from datetime import datetime

import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from chartscope.operators import charts
from chartscope.plans import jobs
from chartscope.sources.tables import TABLE_SCHEMAS, read_table
from chartscope.streaming import upserts
from tests import model as M


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


def test_chart_page_upsert_matches_batch(spark, data_dir):
    got = {(r.entity, r.page): (r.fetch_id, r.tracks) for r in jobs.chart_page_upsert_stream(spark, data_dir).collect()}
    latest = charts.latest_valid_fetches(read_table(spark, data_dir, "chart_pages"))
    expected = {(r.entity, r.page): (r.fetch_id, len(r.tracks)) for r in latest.collect()}
    assert got == expected


def test_item_tag_upsert_matches_batch(spark, data_dir):
    got = {(r.item_id, r.artist, r.title): (list(r.tags), r.lookup_id)
           for r in jobs.item_tag_upsert_stream(spark, data_dir).collect()}
    assert got == {k: (list(v[0]), v[1]) for k, v in M.item_tags(data_dir).items()}


def test_monitors_match_model(spark, data_dir):
    pages = M.read(data_dir, "chart_pages").drop_duplicates("fetch_id")
    pages["valid"] = [M.chart_tracks(b) is not None for b in pages["body"]]
    hour = pages["fetched_at"].dt.tz_localize(None).dt.floor("h")
    health = {r.window_start: (r.fetches, r.valid, r.failed, r.throttled)
              for r in jobs.fetch_health_stream(spark, data_dir).collect()}
    expected = {}
    for h, grp in pages.groupby(hour):
        v = int(grp["valid"].sum())
        expected[h.to_pydatetime()] = (len(grp), v, len(grp) - v, int((grp["status"] == 429).sum()))
    assert health == expected

    late = {r.window_start: (r.fetches, r.late, r.max_delay_s)
            for r in jobs.late_arrival_report_stream(spark, data_dir).collect()}
    delay = (pages["landed_at"] - pages["fetched_at"]).dt.total_seconds()
    day = pages["fetched_at"].dt.tz_localize(None).dt.floor("D")
    expected = {d.to_pydatetime(): (len(g), int((g > 3600).sum()), float(g.max())) for d, g in delay.groupby(day)}
    assert late.keys() == expected.keys()
    for k, (n, n_late, mx) in expected.items():
        assert late[k][:2] == (n, n_late) and late[k][2] == pytest.approx(mx, abs=1e-6)

    vocab = M.vocabulary(data_dir)
    cat = M.item_tags(data_dir)
    counts: Counter = Counter()
    for row in pages.itertuples(index=False):
        tracks = M.chart_tracks(row.body)
        if tracks is None or row.page > 9:
            continue
        h = pd.Timestamp(row.fetched_at).tz_localize(None).floor("h").to_pydatetime()
        for t in tracks:
            mbid = t.get("mbid")
            item_id = mbid.replace('"', "") if isinstance(mbid, str) else ""
            key = (item_id, None, None) if item_id else (None, (t.get("artist") or {}).get("name"), t.get("name"))
            for tag in cat.get(key, (["---"], None))[0]:
                if M.norm(tag) in vocab:
                    counts[(h, M.norm(tag))] += 1
    got = {(r.window_start, r.genre): r.n for r in jobs.hourly_genre_counts_stream(spark, data_dir).collect()}
    assert got == dict(counts)


def test_upsert_resumes_without_loss_or_doubling(spark, data_dir, scratch_dir):
    pages = read_table(spark, data_dir, "chart_pages")
    source = f"{scratch_dir}/source"
    # Three files in landing order; a window over this small test table is fine.
    ordered = pages.withColumn("_part", F.ntile(3).over(Window.orderBy("landed_at", "fetch_id")))
    parts = [ordered.where(F.col("_part") == i).drop("_part") for i in (1, 2, 3)]
    table, quarantine, checkpoint = (f"{scratch_dir}/{n}" for n in ("table", "quarantine", "checkpoint"))

    def run():
        stream = (spark.readStream.schema(TABLE_SCHEMAS["chart_pages"]).option("maxFilesPerTrigger", 1)
                  .parquet(source))
        # The second of the three batches merges the table.
        upserts.upsert_chart_pages(stream, table, quarantine, checkpoint, merge_every=2).awaitTermination()

    parts[0].coalesce(1).write.mode("append").parquet(source)
    run()
    parts[1].coalesce(1).write.mode("append").parquet(source)
    parts[2].coalesce(1).write.mode("append").parquet(source)
    run()
    run()
    assert {r.batch for r in spark.read.parquet(f"{table}-merged").select("batch").distinct().collect()} == {1}
    got = {(r.entity, r.page): r.fetch_id for r in upserts.read_chart_page_table(spark, table).collect()}
    expected = {(r.entity, r.page): r.fetch_id for r in charts.latest_valid_fetches(pages).collect()}
    assert got == expected
    failed = {r.fetch_id: r.reason for r in upserts.read_chart_page_quarantine(spark, quarantine).collect()}
    expected = {r.fetch_id: r.reason for r in charts.quarantine_chart_pages(pages).collect()}
    assert failed == expected


def test_monitor_resumes_without_doubling(spark, data_dir, scratch_dir):
    from chartscope.streaming import snapshots
    from chartscope.streaming.monitors import fetch_health, run_to_snapshots
    pages = read_table(spark, data_dir, "chart_pages")
    source = f"{scratch_dir}/source"
    halves = pages.randomSplit([0.5, 0.5], seed=3)
    table, checkpoint = f"{scratch_dir}/table", f"{scratch_dir}/checkpoint"

    def run():
        stream = (spark.readStream.schema(TABLE_SCHEMAS["chart_pages"]).option("maxFilesPerTrigger", 1)
                  .parquet(source))
        run_to_snapshots(fetch_health(stream), table, checkpoint).awaitTermination()

    halves[0].coalesce(1).write.mode("append").parquet(source)
    run()
    halves[1].coalesce(1).write.mode("append").parquet(source)
    # Re-deliver the first half as a new file: copies of known fetch_ids must not count again.
    halves[0].coalesce(1).write.mode("append").parquet(source)
    run()
    got = {r.window_start: r.fetches for r in snapshots.read_latest(spark, table).collect()}
    once = pages.dropDuplicates(["fetch_id"]).groupBy(F.date_trunc("hour", "fetched_at").alias("h")).count()
    assert got == {r.h: r["count"] for r in once.collect()}


def test_copies_in_a_later_run_do_not_count(spark, data_dir, scratch_dir):
    from chartscope.streaming import snapshots
    from chartscope.streaming.monitors import fetch_health, run_to_snapshots
    pages = read_table(spark, data_dir, "chart_pages")
    # Three files in landing order; a window over this small test table is fine.
    ordered = pages.withColumn("_part", F.ntile(3).over(Window.orderBy("landed_at", "fetch_id")))
    parts = [ordered.where(F.col("_part") == i).drop("_part") for i in (1, 2, 3)]
    source = f"{scratch_dir}/source"
    table, checkpoint = f"{scratch_dir}/table", f"{scratch_dir}/checkpoint"

    def run():
        stream = (spark.readStream.schema(TABLE_SCHEMAS["chart_pages"]).option("maxFilesPerTrigger", 1)
                  .parquet(source))
        run_to_snapshots(fetch_health(stream), table, checkpoint).awaitTermination()

    for part in parts:
        part.coalesce(1).write.mode("append").parquet(source)
        run()
    # The first file delivered again at the end: its copies carry old landing times.
    parts[0].coalesce(1).write.mode("append").parquet(source)
    run()
    got = {r.window_start: (r.fetches, r.valid) for r in snapshots.read_latest(spark, table).collect()}
    expected = {r.window_start: (r.fetches, r.valid)
                for r in jobs.fetch_health_stream(spark, data_dir).collect()}
    assert got == expected


def test_stream_reads_a_table_folder(spark, data_dir, scratch_dir):
    from chartscope.sources.tables import stream_table
    from chartscope.streaming import snapshots
    from chartscope.streaming.monitors import fetch_health, run_to_snapshots
    pages = read_table(spark, data_dir, "chart_pages")
    pages.repartition(3).write.parquet(f"{scratch_dir}/data/chart_pages.parquet")
    stream = stream_table(spark, f"{scratch_dir}/data", "chart_pages")
    run_to_snapshots(fetch_health(stream), f"{scratch_dir}/t", f"{scratch_dir}/c").awaitTermination()
    got = sum(r.fetches for r in snapshots.read_latest(spark, f"{scratch_dir}/t").collect())
    assert got == pages.select("fetch_id").distinct().count()


def test_small_files_share_a_batch(spark, data_dir, scratch_dir):
    from chartscope.sources.tables import stream_table
    from chartscope.streaming.monitors import late_arrivals, run_to_snapshots
    read_table(spark, data_dir, "chart_pages").repartition(5).write.parquet(f"{scratch_dir}/data/chart_pages.parquet")
    results = []
    for name, limit, batches in (("default", {}, 1), ("tiny", {"max_bytes_per_trigger": 1}, 5)):
        aggregate = late_arrivals(stream_table(spark, f"{scratch_dir}/data", "chart_pages", **limit))
        run_to_snapshots(aggregate, f"{scratch_dir}/{name}", f"{scratch_dir}/{name}-checkpoint").awaitTermination()
        table = spark.read.parquet(f"{scratch_dir}/{name}")
        assert table.select("batch").distinct().count() == batches
        results.append({tuple(row) for row in table.where(F.col("batch") == batches - 1).drop("batch").collect()})
    assert results[0] == results[1]


def test_upsert_reads_each_batch_once(spark, data_dir, scratch_dir):
    from chartscope.sources.tables import stream_table
    query = upserts.upsert_chart_pages(stream_table(spark, data_dir, "chart_pages"), *(f"{scratch_dir}/{n}" for n in ("table", "bad", "state")))
    query.awaitTermination()
    assert sum(p["numInputRows"] for p in query.recentProgress) == read_table(spark, data_dir, "chart_pages").count()
    assert upserts.read_chart_page_quarantine(spark, f"{scratch_dir}/bad").count() > 0


def test_tags_looked_up_after_a_batch_count(spark, scratch_dir):
    from chartscope.streaming.monitors import count_hourly_tracks, read_hourly_genres
    at = [datetime(2026, 11, 2, 5, minute) for minute in (10, 20)]
    # Charts and tags are made up for the test; the second file brings a copy of the first fetch.
    body = json.dumps({"tracks": {"track": [{"name": "One", "mbid": "", "artist": {"name": "A"}}] * 2}})
    first, second, failed = ((1, "avalon", 1, at[0], at[0], 200, body), (2, "avalon", 1, at[1], at[1], 200, body),
                             (3, "avalon", 2, at[1], at[1], 502, "<html>"))
    vocab = spark.createDataFrame([("folk",)], "genre string")
    for rows in ([first], [first, second, failed]):
        spark.createDataFrame(rows, TABLE_SCHEMAS["chart_pages"]).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/pages")
        stream = spark.readStream.schema(TABLE_SCHEMAS["chart_pages"]).parquet(f"{scratch_dir}/pages")
        count_hourly_tracks(stream, f"{scratch_dir}/table", f"{scratch_dir}/checkpoint").awaitTermination()

    def genres(*tags):
        catalog = spark.createDataFrame([(None, "A", "One", list(tags))], "item_id string, artist string, title string, tags array<string>")
        return [tuple(r) for r in read_hourly_genres(spark, f"{scratch_dir}/table", catalog, vocab).collect()]

    assert genres("---") == []
    assert genres("Folk", "live") == [(datetime(2026, 11, 2, 5), "folk", 4)]
