"""How far the indicators explain tastes, and which genres' trends are more than chance."""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartscope.functions.text import csv_fields, is_unsigned_digits
from chartscope.operators.analysis import entity_shares, genre_indicator_correlation
from chartscope.operators.indicators import panel_indicator_rows
from chartscope.session import materialize

# Workers get the functions below with their tasks and need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def incomplete_beta(x: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The regularised incomplete beta function, from its continued fraction.

    The fraction converges fast below the mean of the distribution; beyond it, the other tail is
    computed instead.
    """
    flip = x > (a + 1) / (a + b + 2)
    x, a, b = np.where(flip, 1 - x, x), np.where(flip, b, a), np.where(flip, a, b)
    tail = np.ones_like(x)
    for m in range(int(60 + 4 * math.sqrt(np.max(a + b, initial=1))), 0, -1):
        half = m // 2
        even = half * (b - half) * x / ((a + m - 1) * (a + m))
        odd = -(a + half) * (a + b + half) * x / ((a + m - 1) * (a + m))
        tail = 1 + (odd if m % 2 else even) / tail
    log_gamma = np.vectorize(math.lgamma, otypes=[float])
    with np.errstate(divide="ignore"):
        scale = np.exp(a * np.log(x) + b * np.log1p(-x) + log_gamma(a + b) - log_gamma(a) - log_gamma(b)) / a
    found = scale / tail
    return np.where(flip, 1 - found, found)


def correlation_p_values(r: pd.Series, areas: pd.Series) -> pd.Series:
    """Two-sided p-values of correlations over ``areas`` points, by Student's t distribution.

    Null for fewer than three points or no correlation; 0 if r is 1 or -1 or p is below 1e-9.
    """
    out = pd.Series(np.nan, index=r.index, dtype=float)
    tested = r.notna() & (areas >= 3)
    x = 1 - r[tested].to_numpy() ** 2
    p = incomplete_beta(np.clip(x, 0, 1), (areas[tested].to_numpy() - 2) / 2, np.full(len(x), 0.5))
    out[tested] = np.where((1 - np.abs(r[tested].to_numpy()) < 1e-12) | (p < 1e-9), 0.0, p)
    return out


def with_adjusted_p(tests: DataFrame, family: str) -> DataFrame:
    """Add p_adjusted, which controls the share of false discoveries within each ``family``.

    By Benjamini and Hochberg: the smallest p * tests / (tests with at most that p) over all p that
    are no smaller.  Equal p stay equal.  A family is one vocabulary of genres, so it fits a task.
    """
    whole = Window.partitionBy(family)
    ratio = F.col("p") * (F.count("p").over(whole) / F.count("p").over(whole.orderBy("p")))
    ranked = tests.withColumn("ratio", F.least(ratio, F.lit(1.0)))
    return ranked.withColumn("p_adjusted", F.when(F.col("p").isNotNull(), F.min("ratio").over(
        whole.orderBy(F.col("p").desc())))).drop("ratio")


def genre_trend_discoveries(genre_counts: DataFrame, indicators: dict[str, DataFrame]) -> DataFrame:
    """Per indicator and genre the correlation r, its p-value and its adjusted p-value."""
    p_value = F.pandas_udf(correlation_p_values, "double")
    # All values join while the genres of an area are together for its shares.
    shares = entity_shares(genre_counts)
    for name, values in indicators.items():
        shares = shares.join(values.select("entity", F.struct("value").alias(name)), "entity", "left")
    shares = materialize(shares)
    found = []
    for name in indicators:
        own = shares.where(F.col(name).isNotNull()).select("entity", "genre", "share", F.col(name)["value"].alias("value"))
        areas = own.select(F.countDistinct("entity")).scalar()
        r = genre_indicator_correlation(own)
        found.append(r.select(F.lit(name).alias("indicator"), "genre", "r", areas.alias("areas")))
    tests = found[0]
    for more in found[1:]:
        tests = tests.unionByName(more)
    # NaN is what pandas makes of null.
    tests = tests.withColumn("p", F.nullif(p_value("r", "areas"), F.lit(float("nan")))).drop("areas")
    return with_adjusted_p(materialize(tests), "indicator")


def taste_explained(genre_counts: DataFrame, tiers: DataFrame) -> DataFrame:
    """How much of the spread of tastes the tiers explain: entities, explained, by_chance (one row).

    An area's taste is the vector of its genre shares.  Sums of squares around the means are taken
    genre by genre over the areas that hear it; all others add the square of the mean.
    """
    shares = materialize(entity_shares(genre_counts.join(tiers.select("entity", "tier"), "entity")))
    sizes = shares.groupBy("tier").agg(F.countDistinct("entity").alias("size"))
    m, t = sizes.select(F.sum("size")).scalar(), sizes.select(F.count("*")).scalar()
    means = shares.groupBy("genre").agg((F.sum("share") / m).alias("mean"))
    spread = (shares.join(means, "genre").groupBy("genre", "mean")
              .agg(F.sum((F.col("share") - F.col("mean")) ** 2).alias("squares"), F.count("*").alias("with_it"))
              .agg(F.sum(F.col("squares") + (m - F.col("with_it")) * F.col("mean") ** 2).alias("total")))
    between = (shares.groupBy("tier", "genre").agg(F.sum("share").alias("sum")).join(sizes, "tier").join(means, "genre")
               .groupBy("genre", "mean")
               .agg(F.sum(F.col("size") * (F.col("sum") / F.col("size") - F.col("mean")) ** 2).alias("squares"),
                    F.sum("size").alias("with_it"))
               .agg(F.sum(F.col("squares") + (m - F.col("with_it")) * F.col("mean") ** 2)))
    defined = (m > 1) & (F.col("total") >= 1e-12)
    return spread.where(m > 0).select(
        m.alias("entities"), F.when(defined, between.scalar() / F.col("total")).alias("explained"),
        F.when(defined, (t - 1) / (m - 1)).alias("by_chance"))


def yearly_wide_values(index_lines: DataFrame, first_year: int, last_year: int, first_field: int = 2) -> DataFrame:
    """Every year's value per area of the wide export: year, entity, value.

    Field ``first_field``, counted from 0, holds ``first_year``.  The latest line with a number wins.
    """
    fields = index_lines.select("line_no", csv_fields(F.col("line")).alias("f")).where(
        (F.size("f") >= 3) & (F.lower(F.get("f", 1)) != "country"))
    cells = fields.select("line_no", F.lower(F.get("f", 1)).alias("entity"), F.posexplode(
        F.slice("f", first_field + 1, last_year - first_year + 1)).alias("at", "text"))
    return (cells.where(is_unsigned_digits(F.col("text")) & F.col("text").try_cast("double").isNotNull())
            .groupBy((F.col("at") + first_year).alias("year"), "entity")
            .agg(F.max_by(F.col("text").try_cast("double"), "line_no").alias("value")))


def indicator_association(index_lines: DataFrame, panel_lines: DataFrame, first_year: int = 1990,
                          last_year: int = 2017) -> DataFrame:
    """The correlation of both indicators in each year, over areas that have both: year, entities, r."""
    rates = (panel_indicator_rows(panel_lines)
             .where((F.col("code") != "") & F.col("value").isNotNull() & F.col("period").rlike(r"^[0-9]{4}\z"))
             .groupBy(F.col("period").cast("int").alias("year"), F.lower("entity").alias("entity"))
             .agg(F.max_by("value", "line_no").alias("rate")))
    both = yearly_wide_values(index_lines, first_year, last_year).join(rates, ["year", "entity"])
    varies = (F.min("value") < F.max("value")) & (F.min("rate") < F.max("rate"))
    return both.groupBy("year").agg(F.count("*").alias("entities"), F.when(varies, F.corr("value", "rate")).alias("r"))
