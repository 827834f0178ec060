"""The live profile equals a full recount after every update."""

from __future__ import annotations

import json
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import Window
from pyspark.sql import functions as F

from chartscope.operators.catalog import item_tags
from chartscope.operators.charts import chart_rows
from chartscope.plans import jobs
from chartscope.plans.profile import genre_profile
from chartscope.session import materialize
from chartscope.sources.tables import TABLE_SCHEMAS
from chartscope.streaming import live_profile
from chartscope.streaming.live_profile import read_live_profile, update_live_profile

LOGS = {"chart_pages": "fetch_id", "track_lookups": "lookup_id"}


def test_every_update_equals_a_recount(spark, data_root, scratch_dir):
    study = jobs.Study(spark, f"{data_root}/odd")
    values, vocab = materialize(study.wide_values), materialize(study.vocab)
    buckets = materialize(study.wide_buckets)
    # Three parts of each log in an order that has nothing to do with time, so old rows come late.
    parts = {log: study.table(log).withColumn("part", F.ntile(3).over(Window.orderBy(F.xxhash64(key), key))) for log, key in LOGS.items()}
    seen = 0
    for step in ([("chart_pages", 1)], [("track_lookups", 1), ("track_lookups", 2)], [("chart_pages", 2), ("chart_pages", 3)],
                 [("track_lookups", 3), ("chart_pages", 1)]):  # the last file holds copies
        for log, part in step:
            parts[log].where(F.col("part") == part).drop("part").coalesce(1).write.mode("append").parquet(f"{scratch_dir}/{log}")
        if step[0] == ("chart_pages", 1):
            spark.createDataFrame([], TABLE_SCHEMAS["track_lookups"]).write.mode("append").parquet(f"{scratch_dir}/track_lookups")
        streams = [spark.readStream.schema(TABLE_SCHEMAS[log]).option("maxFilesPerTrigger", 1).parquet(f"{scratch_dir}/{log}") for log in LOGS]
        update_live_profile(*streams, buckets, vocab, f"{scratch_dir}/live")
        got = sorted(map(str, read_live_profile(spark, f"{scratch_dir}/live", buckets).collect()))
        pages, lookups = (spark.read.schema(TABLE_SCHEMAS[log]).parquet(f"{scratch_dir}/{log}") for log in LOGS)
        assert got == sorted(map(str, genre_profile(values, chart_rows(pages), item_tags(lookups), vocab).collect()))
        assert len(got) >= seen
        seen = len(got)
    assert seen > 100


def test_a_stopped_batch_is_made_good_from_stored_tables(spark, scratch_dir, monkeypatch):
    buckets = spark.createDataFrame([("avalon", 0.5, 1)], "entity string, value double, bucket int")
    vocab = spark.createDataFrame([("folk",), ("rock",)], "genre string")
    at = [datetime(2026, 11, 2, hour) for hour in range(4)]

    # Tracks, charts and tags are made up for the test.
    def arrive(n, titles, tags):
        tracks = [{"name": title, "mbid": "", "artist": {"name": "A"}} for title in titles]
        page = (n, "Avalon ", 1, at[n], at[n], 200, json.dumps({"tracks": {"track": tracks}}))
        lookups = [(10 * n + i, None, "A", title, at[n], 200, json.dumps({"track": {"toptags": {"tag": [{"name": t} for t in names]}}}))
                   for i, (title, names) in enumerate(tags.items())]
        for log, rows in (("chart_pages", [page]), ("track_lookups", lookups)):
            spark.createDataFrame(rows, TABLE_SCHEMAS[log]).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/{log}")

    def update():
        streams = [spark.readStream.schema(TABLE_SCHEMAS[log]).parquet(f"{scratch_dir}/{log}") for log in LOGS]
        update_live_profile(*streams, buckets, vocab, f"{scratch_dir}/live")
        return {r.genre: r.n for r in read_live_profile(spark, f"{scratch_dir}/live", buckets).collect()}

    arrive(1, ["One", "Two"], {"One": ["Folk"], "Three": ["rock"]})
    assert update() == {"folk": 1}

    arrive(2, ["Two", "Two", "Three"], {"One": ["rock"], "Two": ["Rock", "folk"]})

    def stop(rows, path, *others, write=live_profile.write_addition):
        if path.endswith("/counts"):
            raise OSError("stopped")
        write(rows, path, *others)

    with monkeypatch.context() as stopped:
        stopped.setattr(live_profile, "write_addition", stop)
        with pytest.raises(StreamingQueryException):
            update()
    assert update() == {"folk": 2, "rock": 3}
    # Pages and tracks are matched by joins of stored tables, not one by one in a state store.
    assert not [*Path(scratch_dir, "live").glob("*/state")]
