"""Charts with the tags that were known when they were fetched.

Every charted track takes its latest lookup up to the fetch.  A hit track may have millions of
fetches and lookups, so its history is never sorted as a whole: it is cut into slots of time.
The last lookup of each slot is carried into the following ones, which takes one row per slot,
and only the rows within a slot are sorted together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartscope.functions.text import remove_quotes
from chartscope.operators.catalog import KEY, request_key_of_chart_row
from chartscope.sources.chart_log import page_key_entity, parse_chart_pages
from chartscope.sources.lookup_log import parse_track_lookups, request_key_columns, tags_or_placeholder


def tags_at_fetch_time(pages: DataFrame, lookups: DataFrame, slot: str = "hour") -> DataFrame:
    """One row per track of every valid fetch: fetch_id, pos, entity, page, tags, lookup_id.

    Of equally late lookups the larger lookup_id counts.  Tracks without a usable lookup by then
    have the placeholder and no lookup_id.  Rows with the same fetch_id are copies of one fetch, as
    are rows with the same lookup_id.  ``slot`` is a unit of time; the busiest track's rows within
    one must fit a task.
    """
    # An inner explode would add a filter on the tracks, which parses every body once more.
    fetches = parse_chart_pages(pages).select(
        "fetch_id", page_key_entity(F.col("entity")).alias("entity"), "page", "fetched_at",
        F.posexplode_outer("tracks").alias("pos", "t")).where("pos is not null")
    rows = fetches.select(
        "fetch_id", (F.col("pos") + 1).cast("int").alias("pos"), "entity", "page", "fetched_at",
        F.coalesce(remove_quotes(F.col("t.mbid")), F.lit("")).alias("item_id"),
        F.col("t.artist.name").alias("artist"), F.col("t.name").alias("title"))
    charted = rows.select(F.struct("fetch_id", "pos", "entity", "page").alias("row"), "fetched_at",
                          *request_key_of_chart_row()[1:])
    known = parse_track_lookups(lookups).where("usable").select(
        *request_key_columns(F.col("mbid"), F.col("artist"), F.col("title")), "fetched_at",
        F.struct("fetched_at", "lookup_id", "tags").alias("lookup"))
    charted, known = (side.withColumn("slot", F.date_trunc(slot, "fetched_at")) for side in (charted, known))
    # A slot with charts comes before the last lookup of the same slot, so it gets that of an earlier one.
    ends = known.groupBy(*KEY, "slot").agg(F.max("lookup").alias("lookup"))
    before = Window.partitionBy(*KEY).orderBy("slot", F.col("lookup").isNotNull())
    carried = (charted.select(*KEY, "slot").distinct().unionByName(ends, allowMissingColumns=True)
               .withColumn("carried", F.last("lookup", ignorenulls=True).over(before.rowsBetween(Window.unboundedPreceding, 0)))
               .where("lookup is null and carried is not null")
               .select(*KEY, "slot", F.col("carried.fetched_at").alias("fetched_at"), F.col("carried").alias("lookup")))
    # A carried lookup is older than all others of its slot, and lookups come before charts of the same time.
    history = charted.unionByName(known, allowMissingColumns=True).unionByName(carried, allowMissingColumns=True)
    order = Window.partitionBy(*KEY, "slot").orderBy("fetched_at", F.col("row").isNotNull(), F.col("lookup.lookup_id"), "row")
    # Copies of a fetch have the same key and time, so their rows follow each other here and the first one stays.
    found = history.select("row", F.lag("row").over(order).alias("previous"), F.last("lookup", ignorenulls=True).over(
        order.rowsBetween(Window.unboundedPreceding, 0)).alias("lookup")).where("row is not null and not row <=> previous")
    return found.select("row.fetch_id", "row.pos", "row.entity", "row.page",
                        tags_or_placeholder(F.col("lookup.tags")).alias("tags"), "lookup.lookup_id")
