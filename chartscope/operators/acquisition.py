"""Request planning, restart bookkeeping and parallel fetching of chart and track data.

Acquisition lands raw responses in the two logs once; analysis then reads the logs.  The
plans deduplicate requests (a track charted many times is looked up once), and the pending
views let a stopped acquisition resume with exactly the requests that still lack a usable
response.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chartscope.config import MAX_PAGES
from chartscope.operators.catalog import KEY, lookup_attempts, request_key_of_chart_row
from chartscope.operators.charts import limit_chart_pages, page_attempts


def page_request_plan(values: DataFrame, pages: int = MAX_PAGES) -> DataFrame:
    """Pages 1..``pages`` of every area with an indicator value."""
    return values.select("entity", F.explode(F.sequence(F.lit(1), F.lit(pages))).alias("page"))


def pending_page_requests(plan: DataFrame, chart_pages: DataFrame) -> DataFrame:
    """Planned pages without a valid fetch, with the number of fetches tried so far."""
    tried = plan.join(page_attempts(chart_pages), ["entity", "page"], "left")
    return (tried.where(~F.coalesce("done", F.lit(False)))
            .select("entity", "page", F.coalesce("attempts", F.lit(0)).alias("attempts")))


def item_request_plan(rows: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """Distinct request keys of the first pages' chart rows, with how many rows ask."""
    keyed = limit_chart_pages(rows, max_pages).select(*request_key_of_chart_row())
    return keyed.groupBy("kind", *KEY).agg(F.count("*").alias("n"))


def pending_item_requests(plan: DataFrame, lookups: DataFrame) -> DataFrame:
    """Planned keys without a usable lookup, with the number of lookups tried so far."""
    attempts = lookup_attempts(lookups).select(*[F.col(c).alias(f"_{c}") for c in KEY], "attempts", "done")
    same = [plan[c].eqNullSafe(attempts[f"_{c}"]) for c in KEY]
    tried = plan.join(attempts, same[0] & same[1] & same[2], "left")
    return (tried.where(~F.coalesce("done", F.lit(False)))
            .select("kind", *KEY, "n", F.coalesce("attempts", F.lit(0)).alias("attempts")))


def _fill(template: str, **fields: Column) -> Column:
    """``template`` with each {name} replaced by its value; everything else stays as it is."""
    url = F.lit(template)
    for name, value in fields.items():
        url = F.replace(url, F.lit(f"{{{name}}}"), value.cast("string"))
    return url


def _percent_encoded(name: str) -> Column:
    return F.replace(F.url_encode(name), F.lit("+"), F.lit("%20"))


def page_request_urls(plan: DataFrame, url_template: str, page_size: int = 50) -> DataFrame:
    """Add ``url`` to page requests; the template has {entity}, {page} and {limit} fields.

    Parameters are percent-encoded with spaces as %20.
    """
    return plan.withColumn("url", _fill(url_template, entity=_percent_encoded("entity"),
                                        page=F.col("page"), limit=F.lit(page_size)))


def item_request_urls(plan: DataFrame, id_template: str, name_template: str) -> DataFrame:
    """Add ``url`` to track requests: by id ({item_id}) or by name ({artist}, {title})."""
    by_id = _fill(id_template, item_id=_percent_encoded("item_id"))
    by_name = _fill(name_template, artist=_percent_encoded("artist"), title=_percent_encoded("title"))
    return plan.withColumn("url", F.when(F.col("kind") == "id", by_id).otherwise(by_name))


def fetch_responses(requests: DataFrame, fetch: Callable[[str], tuple[int, str]],
                    parallelism: int | None = None) -> DataFrame:
    """Resolve every request's ``url`` with ``fetch`` on the executors; one log row each.

    ``fetch`` returns (HTTP status, body text) and must be safe to repeat, since Spark may
    rerun a task; credentials belong inside it, never in a column.  It is shipped to the
    executors with the task, so it must be importable there (ship its package with
    ``--py-files``) or be a closure, which is serialised by value.  A failure becomes a row
    with status -1 and the error text as body, so one bad request cannot fail the job.  The
    number of partitions bounds the number of concurrent requests.
    """
    out_schema = T.StructType(requests.schema.fields + [
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("fetched_at", T.TimestampType())])

    def resolve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            statuses, bodies, times = [], [], []
            for url in batch["url"]:
                try:
                    status, body = fetch(url)
                except Exception as error:
                    status, body = -1, f"{type(error).__name__}: {error}"
                statuses.append(int(status))
                bodies.append(body)
                times.append(dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))
            yield batch.assign(status=statuses, body=bodies, fetched_at=pd.to_datetime(times))

    spread = requests.repartition(parallelism) if parallelism else requests
    return spread.mapInPandas(resolve, out_schema)


def fetch_to_log(requests: DataFrame, fetch: Callable[[str], tuple[int, str]], log_path: str,
                 parallelism: int | None = None) -> None:
    """Fetch every request and append the responses to the response log at ``log_path``.

    Evaluating the DataFrame of ``fetch_responses`` calls the service each time, so the
    responses are written once, here, and every later step reads the stored log.
    """
    fetch_responses(requests, fetch, parallelism).write.mode("append").parquet(log_path)


def _answer_id(answers: DataFrame) -> Column:
    """The number of the request, if it has one, else a new number."""
    return F.col("number") if "number" in answers.columns else F.monotonically_increasing_id()


def chart_page_log(answers: DataFrame) -> DataFrame:
    """Answers to page requests (entity, page, status, body, fetched_at) as chart log rows."""
    return answers.select(_answer_id(answers).alias("fetch_id"), "entity", "page", "fetched_at",
                          F.col("fetched_at").alias("landed_at"), F.col("status").cast("int"), "body")


def track_lookup_log(answers: DataFrame) -> DataFrame:
    """Answers to track requests (item_id, artist, title, status, body, fetched_at) as lookup log rows."""
    return answers.select(_answer_id(answers).alias("lookup_id"), F.col("item_id").alias("mbid"),
                          "artist", "title", "fetched_at", F.col("status").cast("int"), "body")
