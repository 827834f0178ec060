"""Analyses that the study's conclusions rest on: correlations, area profiles, joint splits.

Area-by-genre data is sparse: most areas hear a small part of the vocabulary.  Nothing here
materialises the zero cells.  A correlation with zero-filled shares is computed from sums
over the present cells plus closed-form terms for the absent ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartscope.config import BUCKETS
from chartscope.session import materialize


def entity_shares(genre_counts: DataFrame) -> DataFrame:
    """Each area's genre counts as shares of its total: entity, genre, n, share."""
    total = F.sum("n").over(Window.partitionBy("entity"))
    return genre_counts.withColumn("share", F.col("n") / total)


def genre_indicator_correlation(genre_counts: DataFrame, values: DataFrame | None = None) -> DataFrame:
    """Per genre, Pearson's r between its zero-filled share and the area's value.

    Without ``values``, ``genre_counts`` is a stored table that has the share and the value already:
    entity, genre, share, value.

    Areas are those with a value and at least one genre.  With y the value, x the share, N
    areas and m of them hearing the genre, the centred sums are
      Sxy = sum_present x (y - mean_y)          (absent cells have x = 0)
      Sxx = sum_present (x - mean_x)^2 + (N - m) mean_x^2
      Syy = sum_all (y - mean_y)^2
    and r = Sxy / sqrt(Sxx Syy), null when all values or all shares are the same.  The first sum
    of Sxx comes from the variance of the present shares around their own mean, so that one pass
    does and the shares are not brought together by genre.
    """
    shares = genre_counts
    if values is not None:
        # The area-by-genre shares feed several aggregates; materialise them once.
        shares = materialize(entity_shares(genre_counts).join(values.select("entity", "value"), "entity"))
    areas = shares.select("entity", "value").distinct()
    n_areas = areas.select(F.count("*")).scalar()
    mean_y = areas.select(F.avg("value")).scalar()
    syy = areas.select(F.sum((F.col("value") - mean_y) ** 2)).scalar()
    value_varies = areas.select(F.min("value") < F.max("value")).scalar()
    sums = (shares.groupBy("genre")
            .agg(F.count("*").alias("entities"), F.sum("share").alias("sum_x"), F.var_pop("share").alias("variance"),
                 (F.min("share") < F.max("share")).alias("share_varies"),
                 F.sum(F.col("share") * (F.col("value") - mean_y)).alias("Sxy"))
            .withColumn("mean_x", F.col("sum_x") / n_areas))
    sxx_present = F.col("entities") * (
        F.col("variance") + (F.col("sum_x") / F.col("entities") - F.col("mean_x")) ** 2)
    sxx = sxx_present + (n_areas - F.col("entities")) * F.col("mean_x") ** 2
    # Rounding can leave the squares of a constant just above 0, so its extremes decide.
    varies = value_varies & (F.col("share_varies") | (F.col("entities") < n_areas))
    r = F.when(varies & (sxx > 0) & (syy > 0), F.col("Sxy") / F.sqrt(sxx * syy))
    return sums.select("genre", "entities", r.alias("r"))


def joint_indicator_profile(genre_counts: DataFrame, buckets_a: DataFrame,
                            buckets_b: DataFrame) -> DataFrame:
    """Genre shares in the cells of a two-way split of areas by two indicators."""
    cells = (buckets_a.select("entity", F.col("bucket").alias("bucket_a"))
             .join(buckets_b.select("entity", F.col("bucket").alias("bucket_b")), "entity"))
    counts = (genre_counts.join(cells, "entity")
              .groupBy("bucket_a", "bucket_b", "genre").agg(F.sum("n").alias("n")))
    total = F.sum("n").over(Window.partitionBy("bucket_a", "bucket_b"))
    return counts.select("bucket_a", "bucket_b", "genre", "n",
                         (F.col("n").cast("double") * 100 / total).alias("pct"))


def mood_by_indicators(genre_counts: DataFrame, happiness: DataFrame, buckets_a: DataFrame,
                       buckets_b: DataFrame) -> DataFrame:
    """Mean happiness of the genres charted in each cell of a two-way split of areas.

    Genres weigh by their occurrences.  Areas without charts count as areas of their cell.
    """
    cells = (buckets_a.select("entity", F.col("bucket").alias("bucket_a"))
             .join(buckets_b.select("entity", F.col("bucket").alias("bucket_b")), "entity"))
    heard = (genre_counts.join(happiness.select("genre", "happiness"), "genre").groupBy("entity")
             .agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("happiness")).alias("weighted")))
    return (cells.join(heard, "entity", "left").groupBy("bucket_a", "bucket_b")
            .agg(F.count("*").alias("entities"), F.coalesce(F.sum("n"), F.lit(0)).alias("n"),
                 (F.sum("weighted") / F.sum("n")).alias("happiness")))


def genre_partial_correlation(genre_counts: DataFrame, wide: DataFrame, panel: DataFrame) -> DataFrame:
    """Per genre, its share's correlation with each indicator while the other is held constant.

    Areas are those with both values and at least one genre.  Null where a share or value is
    the same in every area, or where one variable determines another.
    """
    both = wide.select("entity", F.col("value").alias("a")).join(
        panel.select("entity", F.col("value").alias("b")), "entity")
    # One table of shares with both values serves both correlations.
    shares = materialize(entity_shares(genre_counts.join(both, "entity")))
    areas = shares.select("entity", "a", "b").distinct()
    r_ab = areas.select(F.try_divide(F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b"))).scalar()

    def with_value(name: str) -> DataFrame:
        return genre_indicator_correlation(shares.select("entity", "genre", "share", F.col(name).alias("value")))

    r = with_value("a").withColumnRenamed("r", "sa").join(
        with_value("b").select("genre", F.col("r").alias("sb")), "genre").withColumn("ab", r_ab)

    def partial(x: str, y: str) -> Column:
        free_y, free_ab = 1 - F.col(y) ** 2, 1 - F.col("ab") ** 2
        value = (F.col(x) - F.col(y) * F.col("ab")) / F.sqrt(free_y * free_ab)
        defined = (free_y >= 1e-9) & (free_ab >= 1e-9) & F.col(x).isNotNull()
        return F.when(defined, F.when(F.abs(value) < 1e-9, 0.0).otherwise(value))

    return r.select("genre", "entities", partial("sa", "sb").alias("r_wide"), partial("sb", "sa").alias("r_panel"))


def tier_share_errors(genre_counts: DataFrame, tiers: DataFrame) -> DataFrame:
    """Every genre's share of its tier with a jackknife standard error over the tier's areas.

    Leaving out area i changes a genre's share by d_i = 100 (c T_i - c_i T) / (T (T - T_i)),
    with c and T the genre's and the tier's occurrences and c_i and T_i those of the area.
    Areas without the genre have c_i = 0; their terms are the tier's sums less those of the
    areas that have it, so no cell is made for them.
    """
    cells = materialize(genre_counts.join(tiers.select("entity", "tier"), "entity").select(
        "tier", "entity", "genre", F.col("n").cast("double").alias("c_i")))
    areas = cells.groupBy("tier", "entity").agg(F.sum("c_i").alias("t_i"))
    totals = areas.groupBy("tier").agg(F.sum("t_i").alias("t"), F.count("*").alias("m"))
    # How much the rest of the tier gains in share when the area leaves.
    areas = areas.join(totals, "tier").withColumn("gain", F.try_divide("t_i", F.col("t") - F.col("t_i")))
    gains = areas.groupBy("tier").agg(F.sum("gain").alias("gain"), F.sum(F.col("gain") ** 2).alias("gain2"))
    genres = cells.groupBy("tier", "genre").agg(F.sum("c_i").alias("c"))
    change = 100 * F.try_divide(F.col("c") * F.col("t_i") - F.col("c_i") * F.col("t"),
                                F.col("t") * (F.col("t") - F.col("t_i")))
    present = (cells.join(areas, ["tier", "entity"]).join(genres, ["tier", "genre"]).withColumn("d", change)
               .groupBy("tier", "genre", "c", "t", "m")
               .agg(F.count("*").alias("with_it"), F.sum("d").alias("d"), F.sum(F.col("d") ** 2).alias("d2"),
                    F.sum("gain").alias("own"), F.sum(F.col("gain") ** 2).alias("own2")))
    pct = F.col("c") * 100 / F.col("t")
    some_lack_it = F.col("with_it") < F.col("m")
    total_d = F.col("d") + F.when(some_lack_it, pct * (F.col("gain") - F.col("own"))).otherwise(0.0)
    total_d2 = F.col("d2") + F.when(some_lack_it, pct ** 2 * (F.col("gain2") - F.col("own2"))).otherwise(0.0)
    squares = F.greatest(total_d2 - total_d ** 2 / F.col("m"), F.lit(0.0))
    se = F.sqrt((F.col("m") - 1) / F.col("m") * squares)
    return present.join(gains, "tier").select(
        "tier", "genre", F.col("c").cast("long").alias("n"), pct.alias("pct"),
        F.when(F.col("m") > 1, F.when(se < 1e-9, 0.0).otherwise(se)).alias("se"), F.col("m").alias("entities"))


def entity_top_genres(genre_counts: DataFrame, k: int = 3) -> DataFrame:
    """Each area's ``k`` most frequent genres with their share of the area's total."""
    per_entity = Window.partitionBy("entity")
    order = per_entity.orderBy(F.col("n").desc(), F.col("genre"))
    ranked = genre_counts.select(
        "entity", "genre", "n",
        F.row_number().over(order).cast("int").alias("rnk"),
        (F.col("n").cast("double") * 100 / F.sum("n").over(per_entity)).alias("pct"))
    return ranked.where(F.col("rnk") <= k).select("entity", "rnk", "genre", "n", "pct")


def approx_bucket_bounds(values: DataFrame, k: int = BUCKETS, accuracy: int = 10000) -> DataFrame:
    """Approximate cut values splitting the values into ``k`` equal-count ranges.

    ``percentile_approx`` merges per-partition sketches; its rank error is 1/accuracy of n.
    """
    cuts = [j / k for j in range(1, k)]
    sketch = values.agg(F.percentile_approx("value", cuts, accuracy).alias("v"))
    return sketch.select(F.posexplode("v").alias("cut0", "value")).select(
        (F.col("cut0") + 1).cast("int").alias("cut"), "value")


def approx_distinct_per_group(rows: DataFrame, group: str, col: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct ``col`` values per group."""
    return rows.groupBy(group).agg(F.approx_count_distinct(col, rsd).alias("distinct"))


def heavy_hitters(rows: DataFrame, group: str, col: str, phi: float = 0.01) -> DataFrame:
    """Values holding at least ``phi`` of their group's rows, with their counts.

    Counts are exact: a map-side combined count per (group, value) is as cheap as a sketch
    here, and exact counts meet every error bound.
    """
    counts = rows.groupBy(group, col).agg(F.count("*").alias("n"))
    totals = counts.groupBy(group).agg(F.sum("n").alias("_total"))
    return (counts.join(totals, group).where(F.col("n") >= phi * F.col("_total"))
            .select(group, col, "n"))
