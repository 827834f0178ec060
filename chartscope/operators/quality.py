"""Validation reports that check how the study's inputs fit together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartscope.operators.catalog import request_key_of_chart_row


def entity_match_report(values: DataFrame, limited_rows: DataFrame) -> DataFrame:
    """Area names on one side only: indicator areas without charts ('no_charts') and
    charted areas without an indicator value ('no_value')."""
    indicator = values.select("entity").distinct()
    charted = limited_rows.select("entity").distinct()
    no_charts = indicator.join(charted, "entity", "left_anti").withColumn("side", F.lit("no_charts"))
    no_value = charted.join(indicator, "entity", "left_anti").withColumn("side", F.lit("no_value"))
    return no_charts.unionByName(no_value)


def track_reach_by_bucket(limited_rows: DataFrame, buckets: DataFrame) -> DataFrame:
    """Per request key: chart rows, distinct areas and distinct buckets charting it."""
    rows = limited_rows.join(buckets.select("entity", "bucket"), "entity", "left")
    keyed = rows.select(*request_key_of_chart_row(), "entity", "bucket")
    return (keyed.groupBy("kind", "item_id", "artist", "title")
            .agg(F.count("*").alias("rows"), F.countDistinct("entity").alias("entities"),
                 F.countDistinct("bucket").alias("buckets")))


def linked_area_names(panel_areas: DataFrame, chart_areas: DataFrame) -> DataFrame:
    """Link every panel area to the chart area it means: entity, chart_entity, link.

    ``link`` is 'same' for equal names, 'reworded' if exactly one unlinked name on each side
    holds the same words in any order, 'ambiguous' if several do, else 'none'.  Names are
    counted per set of words, so no pairs of names are compared.
    """
    words = F.regexp_extract_all(F.lower("entity"), F.lit(r"[\p{L}\p{M}\p{Nd}]+"), F.lit(0))
    words = F.sort_array(F.transform(words, lambda w: F.when(w == "isl", "islands").otherwise(w)))
    panel, chart = (side.select("entity").distinct() for side in (panel_areas, chart_areas))
    same = panel.join(chart, "entity", "left_semi").select(
        "entity", F.col("entity").alias("chart_entity"), F.lit("same").alias("link"))
    left = panel.join(chart, "entity", "left_anti").withColumn("words", words)
    offered = (chart.join(panel, "entity", "left_anti").withColumn("words", words).where(F.size("words") > 0)
               .groupBy("words").agg(F.count("*").alias("charts"), F.min("entity").alias("chart_entity")))
    asking = left.groupBy("words").agg(F.count("*").alias("panels"))
    link = (F.when(F.col("charts").isNull(), "none")
            .when((F.col("charts") == 1) & (F.col("panels") == 1), "reworded").otherwise("ambiguous"))
    rest = left.join(asking, "words").join(offered, "words", "left").withColumn("link", link)
    return same.unionByName(rest.select(
        "entity", F.when(F.col("link") == "reworded", F.col("chart_entity")).alias("chart_entity"), "link"))
