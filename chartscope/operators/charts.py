"""Chart page log: the current valid fetch of every area page, flattened to chart rows.

The log holds retries, refetches, error bodies and re-delivered copies; one area is fetched
far more often than the others.  The latest valid fetch per page is chosen with ``max_by``,
which Spark aggregates partially before the shuffle, so a hot page sends one candidate per
map task instead of all its fetches, and only the parsed track array travels, never the
raw body.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartscope.config import MAX_PAGES
from chartscope.functions.text import remove_quotes
from chartscope.sources.chart_log import page_key_entity, parse_chart_pages

CHART_ROW_COLUMNS = ["entity", "page", "pos", "item_id", "artist", "title", "fetch_id"]


def latest_valid_fetches(pages: DataFrame, parsed: bool = False) -> DataFrame:
    """One row per page key (entity, page): the valid fetch with the latest fetched_at,
    ties to the larger fetch_id, with its track array.

    ``parsed=True`` accepts the output of ``parse_chart_pages`` instead of raw pages.
    """
    parsed = pages if parsed else parse_chart_pages(pages)
    # A filter on validity would be pushed below the parse and repeat it.  A failed fetch has
    # no order instead, so it never wins, and a page with failures only has no winner.
    order = F.when(F.col("valid"), F.struct("fetched_at", "fetch_id"))
    return (parsed.groupBy(page_key_entity(F.col("entity")).alias("entity"), "page")
            .agg(F.max_by(F.struct("fetch_id", "fetched_at", "tracks"), order).alias("w"))
            .where(F.col("w").isNotNull())
            .select("entity", "page", "w.fetch_id", "w.fetched_at", "w.tracks"))


def chart_rows(pages: DataFrame, parsed: bool = False) -> DataFrame:
    """One row per charted track of the current valid fetch of every area page."""
    latest = latest_valid_fetches(pages, parsed)
    rows = latest.select("entity", "page", "fetch_id",
                         F.posexplode("tracks").alias("pos0", "t"))
    return rows.select(
        "entity", "page",
        (F.col("pos0") + 1).cast("int").alias("pos"),
        F.coalesce(remove_quotes(F.col("t.mbid")), F.lit("")).alias("item_id"),
        F.col("t.artist.name").alias("artist"),
        F.col("t.name").alias("title"),
        "fetch_id")


def limit_chart_pages(rows: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """Keep the chart rows of the first ``max_pages`` pages of every area."""
    return rows.where(F.col("page") <= max_pages)


def _fetch_outcomes(pages: DataFrame, parsed: bool = False) -> DataFrame:
    """One row per stored row: its fetch's outcome ('valid' or the failure reason)."""
    parsed = pages if parsed else parse_chart_pages(pages, reasons=True)
    return parsed.select("fetch_id", "entity", "page", "status", "fetched_at",
                         F.coalesce("reason", F.lit("valid")).alias("outcome"))


def quarantine_chart_pages(pages: DataFrame, parsed: bool = False) -> DataFrame:
    """Every fetch whose body cannot be used, once per fetch_id, with the reason.

    ``parsed=True`` accepts ``parse_chart_pages(pages, reasons=True)`` instead of raw pages.
    """
    failed = _fetch_outcomes(pages, parsed).where(F.col("outcome") != "valid")
    return (failed.dropDuplicates(["fetch_id"])
            .select("fetch_id", "entity", "page", "status", "fetched_at",
                    F.col("outcome").alias("reason")))


def chart_fetch_outcomes(pages: DataFrame) -> DataFrame:
    """Fetches per HTTP status and outcome, and how many stored rows were extra copies."""
    per_fetch = (_fetch_outcomes(pages).groupBy("fetch_id")
                 .agg(F.first("status").alias("status"), F.first("outcome").alias("outcome"),
                      F.count("*").alias("rows")))
    return (per_fetch.groupBy("status", "outcome")
            .agg(F.count("*").alias("fetches"), F.sum(F.col("rows") - 1).alias("copies")))


def page_attempts(pages: DataFrame) -> DataFrame:
    """Per page key (entity, page): distinct fetch_ids tried, and whether one of them is valid."""
    return (parse_chart_pages(pages).select(page_key_entity(F.col("entity")).alias("entity"), "page", "fetch_id", "valid")
            .groupBy("entity", "page")
            .agg(F.countDistinct("fetch_id").alias("attempts"), F.max("valid").alias("done")))
