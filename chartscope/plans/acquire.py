"""Acquisition and study in one run: request charts, look up their tracks, count genres.

Every answer is stored once, in the form of the logs that the study reads, and everything
after that works on the stored rows alone.  A long acquisition is cut into runs: a run's answers
are published together, so a job that stops goes on after the last published run.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartscope.operators import acquisition
from chartscope.operators.catalog import item_tags
from chartscope.operators.charts import chart_rows
from chartscope.plans.profile import genre_profile
from chartscope.sources.published import current_folder, publish, published_folders
from chartscope.sources.tables import TABLE_SCHEMAS, read_table

Answer = Callable[[DataFrame], DataFrame]


def acquire_and_profile(values: DataFrame, vocab: DataFrame, answer_pages: Answer, answer_tracks: Answer,
                        log_dir: str) -> DataFrame:
    """Genre counts per bucket of areas ranked by ``values``, from freshly requested charts.

    ``answer_pages`` gets the page requests (entity, page) and ``answer_tracks`` the distinct
    track requests (kind, item_id, artist, title); both return them with status, body and
    fetched_at, as ``fetch_responses`` does for requests with a URL.  The answers become the
    tables chart_pages and track_lookups in ``log_dir``, a new folder.  Nothing is retried:
    a failed page has no tracks and a failed lookup no genres.
    """
    spark = values.sparkSession
    pages = acquisition.chart_page_log(answer_pages(acquisition.page_request_plan(values)))
    pages.write.parquet(f"{log_dir}/chart_pages.parquet")
    rows = chart_rows(read_table(spark, log_dir, "chart_pages"))
    tracks = acquisition.track_lookup_log(answer_tracks(acquisition.item_request_plan(rows)))
    tracks.write.parquet(f"{log_dir}/track_lookups.parquet")
    return genre_profile(values, rows, item_tags(read_table(spark, log_dir, "track_lookups")), vocab)


def stored_answers(spark: SparkSession, log_dir: str, log: str) -> DataFrame:
    """The answers that all finished runs stored: ``log`` is chart_pages or track_lookups."""
    folders = published_folders(spark, f"{log_dir}/{log}")
    return spark.read.schema(TABLE_SCHEMAS[log]).parquet(*folders) if folders else spark.createDataFrame([], TABLE_SCHEMAS[log])


def _ask(requests: Callable[[], DataFrame], answer: Answer, to_log: Answer, spark: SparkSession, log_dir: str, log: str,
         runs: int, most: int | None) -> tuple[int, int]:
    """Store the answers of the next runs, ``most`` at most; returns how many were made and are left."""
    plan = f"{log_dir}/{log}_requests"
    if not published_folders(spark, plan):
        # The plan is numbered and dealt once, so no request can move to another run later.
        numbered = requests().withColumn("number", F.monotonically_increasing_id())
        publish(spark, plan, lambda folder: numbered.withColumn(
            "run", F.pmod(F.xxhash64("number"), F.lit(runs)).cast("int")).write.parquet(folder))
    dealt = spark.read.parquet(current_folder(spark, plan))
    done = len(published_folders(spark, f"{log_dir}/{log}"))
    stop = runs if most is None else min(runs, done + most)
    for run in range(done, stop):
        asked = dealt.where(F.col("run") == run).drop("run")
        publish(spark, f"{log_dir}/{log}", lambda folder: to_log(answer(asked)).write.parquet(folder))
    return max(stop - done, 0), runs - max(stop, done)


def acquire_in_runs(values: DataFrame, answer_pages: Answer, answer_tracks: Answer, log_dir: str, runs: int = 20,
                    most_runs: int | None = None) -> bool:
    """Acquire the charts of all areas in ``values`` and the tracks on them; True once all is stored.

    Pages and tracks are requested in ``runs`` runs each, with the functions that
    ``acquire_and_profile`` takes.  Called again with the same ``log_dir`` and ``runs`` after a stop,
    it goes on where the stored answers end and asks for nothing that they hold, failed answers
    included.  Only the run that was cut short is asked again, so more runs lose less.
    ``most_runs`` ends a call early, for example to keep within a daily limit of the service.
    """
    spark = values.sparkSession
    made, left = _ask(lambda: acquisition.page_request_plan(values), answer_pages, acquisition.chart_page_log,
                      spark, log_dir, "chart_pages", runs, most_runs)
    if left:
        return False
    tracks = lambda: acquisition.item_request_plan(chart_rows(stored_answers(spark, log_dir, "chart_pages")))
    _, left = _ask(tracks, answer_tracks, acquisition.track_lookup_log, spark, log_dir, "track_lookups", runs,
                   None if most_runs is None else most_runs - made)
    return not left
