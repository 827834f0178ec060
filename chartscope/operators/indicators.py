"""Indicator exports: parse raw CSV lines into one numeric value per area.

Two layouts are read.  The wide export has one line per area with a value per year, the
latest year last.  The long (panel) export has one line per area and year.  Both are dirty:
headers recur, quoting is mixed, lines are truncated and areas repeat with revised values.
Each operator works line by line, so it scales with the number of lines; the one
aggregation (latest line per area) is a partial-then-final hash aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartscope.config import PANEL_PERIOD
from chartscope.functions.text import csv_fields, is_unsigned_digits, parse_decimal


def _field(at: int) -> Column:
    """Field ``at`` of the fields f, or null."""
    return F.get("f", at) if at >= 0 else F.get("f", F.size("f") + at)


def wide_indicator_fields(index_lines: DataFrame, entity_at: int = 1, value_at: int = -1) -> DataFrame:
    """Every line with at least two fields: its area name and its value, quotes honoured.

    The fields are counted from 0, or from -1 at the end; the value is the last one by default.
    """
    fields = index_lines.select("line_no", csv_fields(F.col("line")).alias("f"))
    return (fields.where(F.size("f") >= 2)
            .select("line_no",
                    _field(entity_at).alias("entity"), _field(value_at).alias("value_text"),
                    F.size("f").cast("int").alias("n_fields")))


def numeric_value_filter(fields: DataFrame) -> DataFrame:
    """Keep rows whose last field, without dots, is a non-empty run of ASCII digits."""
    return fields.where(is_unsigned_digits(F.col("value_text")))


def _latest_per_entity(rows: DataFrame) -> DataFrame:
    """One row per entity: the value of its largest line_no."""
    return (rows.groupBy("entity")
            .agg(F.max_by("value", "line_no").alias("value"), F.max("line_no").alias("line_no")))


def _wide_candidates(index_lines: DataFrame) -> DataFrame:
    fields = wide_indicator_fields(index_lines)
    usable = fields.where((F.col("n_fields") >= 3) & (F.lower("entity") != "country"))
    numeric = numeric_value_filter(usable)
    return (numeric.select("line_no", F.lower("entity").alias("entity"),
                           F.col("value_text").try_cast("double").alias("value"))
            .where(F.col("value").isNotNull()))


def wide_indicator_values(index_lines: DataFrame) -> DataFrame:
    """One numeric latest value per lower-cased area name of the wide export.

    Lines with fewer than three fields, header lines and lines whose last field is not an
    unsigned decimal are dropped; a name repeated later replaces the earlier line.
    """
    return _latest_per_entity(_wide_candidates(index_lines)).select("entity", "value", "line_no")


def wide_indicator_drops(index_lines: DataFrame) -> DataFrame:
    """How many lines of the wide export were dropped, by reason (a data-quality report)."""
    fields = index_lines.select("line_no", csv_fields(F.col("line")).alias("f"))
    entity = F.get("f", 1)
    last = F.element_at("f", -1)
    reason = (F.when(F.size("f") < 3, "short_line")
              .when(F.lower(entity) == "country", "header")
              .when(~is_unsigned_digits(last) | last.try_cast("double").isNull(), "not_numeric"))
    counted = fields.select(F.coalesce(reason, F.lit("kept")).alias("reason"))
    per_reason = counted.groupBy("reason").agg(F.count("*").alias("lines"))
    kept = _wide_candidates(index_lines)
    superseded = kept.select(
        F.lit("superseded").alias("reason"),
        (F.count("*") - F.countDistinct("entity")).alias("lines"))
    return per_reason.where(F.col("reason") != "kept").unionByName(superseded)


def panel_indicator_rows(panel_lines: DataFrame) -> DataFrame:
    """Every line with at least four fields as area, code, period and numeric value."""
    fields = panel_lines.select("line_no", csv_fields(F.col("line")).alias("f"))
    return (fields.where(F.size("f") >= 4)
            .select("line_no",
                    F.get("f", 0).alias("entity"),
                    F.coalesce(F.get("f", 1), F.lit("")).alias("code"),
                    F.get("f", 2).alias("period"),
                    parse_decimal(F.get("f", 3)).alias("value")))


def panel_indicator_values(panel_lines: DataFrame, period: str = PANEL_PERIOD) -> DataFrame:
    """One value per coded area for ``period``; the largest line_no wins a repeat."""
    rows = panel_indicator_rows(panel_lines)
    kept = rows.where((F.col("period") == period) & (F.col("code") != "")
                      & F.col("value").isNotNull())
    return _latest_per_entity(kept.select("line_no", F.lower("entity").alias("entity"), "value")
                              ).select("entity", "value", "line_no")


def latest_panel_value(panel_lines: DataFrame) -> DataFrame:
    """Each coded area's most recent year with a value (the largest line_no within it)."""
    rows = panel_indicator_rows(panel_lines)
    kept = rows.where((F.col("code") != "") & F.col("period").rlike(r"^[0-9]{4}\z")
                      & F.col("value").isNotNull())
    latest = (kept.groupBy(F.lower("entity").alias("entity"))
              .agg(F.max(F.struct("period", "line_no", "value")).alias("w")))
    return latest.select("entity", F.col("w.period").alias("period"), F.col("w.value").alias("value"))
