"""Merge buckets into tiers, compute percentage shares, rank genres and compare tiers.

Windows here are partitioned by tier; a tier holds at most one row per vocabulary term, so
every window partition is bounded by the vocabulary size.  Top-k filters on ``row_number``
are planned as a group limit that keeps k rows per tier before the sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartscope.config import BUCKETS_PER_TIER, MATRIX_TIERS, MATRIX_TOP, TOP_GENRES
from chartscope.functions.text import rounded_label


def tier_of(bucket: Column, per_tier: int = BUCKETS_PER_TIER) -> Column:
    return (F.floor((bucket - 1) / per_tier) + 1).cast("int")


def rollup_tiers(profile: DataFrame, per_tier: int = BUCKETS_PER_TIER) -> DataFrame:
    """Genre counts summed over ``per_tier`` adjacent buckets (rows with a genre only)."""
    rows = profile.where(F.col("genre").isNotNull())
    return (rows.groupBy(tier_of(F.col("bucket"), per_tier).alias("tier"), "genre")
            .agg(F.sum("n").alias("n")))


def tier_ranges(ranges: DataFrame, per_tier: int = BUCKETS_PER_TIER) -> DataFrame:
    """Lowest lo and highest hi over each tier's buckets, genre-less buckets included."""
    return (ranges.groupBy(tier_of(F.col("bucket"), per_tier).alias("tier"))
            .agg(F.min_by("lo", "bucket").alias("lo"), F.max_by("hi", "bucket").alias("hi")))


def profile_ranges(profile: DataFrame) -> DataFrame:
    """The bucket bounds carried by a genre profile (one row per bucket)."""
    return profile.groupBy("bucket").agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"))


def bucket_shares(profile: DataFrame) -> DataFrame:
    """Every genre's percentage of its bucket's genre occurrences, with the bucket bounds.

    The bucket-level view behind the tier charts; a bucket holds at most one row per
    vocabulary term, so the window per bucket is bounded.
    """
    rows = profile.where(F.col("genre").isNotNull() & (F.col("n") > 0))
    total = F.sum("n").over(Window.partitionBy("bucket"))
    return rows.select("bucket", "lo", "hi", "genre", "n",
                       (F.col("n").cast("double") * 100 / total).alias("pct"))


def tier_totals(tier_counts: DataFrame) -> DataFrame:
    """Total genre occurrences per tier: the denominator of shares."""
    return tier_counts.groupBy("tier").agg(F.sum("n").alias("total"))


def tier_shares(tier_counts: DataFrame) -> DataFrame:
    """Every genre's percentage of its tier's genre occurrences."""
    total = F.sum("n").over(Window.partitionBy("tier"))
    return (tier_counts.where(F.col("n") > 0)
            .withColumn("pct", F.col("n").cast("double") * 100 / total))


def rank_genres(shares: DataFrame) -> DataFrame:
    """Rank genres within each tier by count descending, ties by genre."""
    order = Window.partitionBy("tier").orderBy(F.col("n").desc(), F.col("genre"))
    return shares.withColumn("rnk", F.row_number().over(order).cast("int"))


def top_genres(ranked: DataFrame, k: int = TOP_GENRES) -> DataFrame:
    return ranked.where(F.col("rnk") <= k)


def top_genre_union(ranked: DataFrame, k: int = MATRIX_TOP) -> DataFrame:
    """Distinct genres in the top ``k`` of any tier."""
    return top_genres(ranked, k).select("genre").distinct()


def share_matrix(ranked: DataFrame, k: int = MATRIX_TOP, tiers: int = MATRIX_TIERS) -> DataFrame:
    """Genre-by-tier matrix of shares for genres in any tier's top ``k``.

    0.0 means 'outside that tier's top k', not 'absent'.  Every tier 1..tiers has a column.
    """
    top = top_genres(ranked, k)
    pivoted = top.groupBy("genre").pivot("tier", list(range(1, tiers + 1))).agg(F.first("pct"))
    cols = [F.coalesce(F.col(str(t)), F.lit(0.0)).alias(f"tier_{t}") for t in range(1, tiers + 1)]
    return pivoted.select("genre", *cols)


def tier_comparison(profile: DataFrame, per_tier: int = BUCKETS_PER_TIER,
                    k: int = TOP_GENRES) -> DataFrame:
    """Each tier's top ``k`` genres by share, with the tier's value range."""
    ranked = rank_genres(tier_shares(rollup_tiers(profile, per_tier)))
    ranges = tier_ranges(profile_ranges(profile), per_tier)
    return (top_genres(ranked, k).join(F.broadcast(ranges), "tier")
            .select("tier", "lo", "hi", "genre", "n", "pct", "rnk"))


def tier_labels(ranges: DataFrame) -> DataFrame:
    """Legend label 'Group t: range lo-hi' with bounds rounded to 3 places."""
    label = F.concat(F.lit("Group "), F.col("tier").cast("string"), F.lit(": range "),
                     rounded_label(F.col("lo")), F.lit("-"), rounded_label(F.col("hi")))
    return ranges.select("tier", label.alias("label"))


def tier_diversity(tier_counts: DataFrame) -> DataFrame:
    """Distinct genres heard and total occurrences per tier."""
    return (tier_counts.groupBy("tier")
            .agg(F.count(F.when(F.col("n") > 0, True)).alias("genres"),
                 F.sum("n").alias("total")))


def tier_exclusive_genres(tier_counts: DataFrame) -> DataFrame:
    """Genres heard in exactly one tier, with that tier and count."""
    heard = tier_counts.where(F.col("n") > 0)
    per_genre = heard.groupBy("genre").agg(F.count("*").alias("tiers"),
                                           F.max_by("tier", "n").alias("tier"),
                                           F.max("n").alias("n"))
    return per_genre.where(F.col("tiers") == 1).select("genre", "tier", "n")


def genre_rank_shift(ranked: DataFrame) -> DataFrame:
    """Rank and share of every genre in the lowest tier (1) and the highest tier present."""
    high_tier = ranked.select(F.max("tier")).scalar()
    low = ranked.where(F.col("tier") == 1).select(
        "genre", F.col("rnk").alias("rnk_low"), F.col("pct").alias("pct_low"))
    high = ranked.where(F.col("tier") == high_tier).select(
        "genre", F.col("rnk").alias("rnk_high"), F.col("pct").alias("pct_high"))
    both = low.join(high, "genre", "full_outer")
    return both.select("genre", "rnk_low", "pct_low", "rnk_high", "pct_high",
                       (F.col("rnk_low") - F.col("rnk_high")).cast("int").alias("shift"))


def genre_share_trend(shares: DataFrame) -> DataFrame:
    """Per genre, the least-squares slope of its share (percentage points per tier) across
    all tiers, with the share taken as 0 in tiers where the genre is not heard.

    With T tiers numbered 1..T, slope = sum_t (t - mean_t) pct_t / sum_t (t - mean_t)^2;
    tiers without the genre add nothing to the numerator, so only heard cells are summed.
    """
    tiers_present = shares.select("tier").distinct()
    n_tiers = tiers_present.select(F.count("*")).scalar()
    mean_t = tiers_present.select(F.avg("tier")).scalar()
    stt = tiers_present.select(F.sum((F.col("tier") - mean_t) ** 2)).scalar()
    per_genre = shares.groupBy("genre").agg(
        F.count("*").alias("tiers_heard"),
        F.sum((F.col("tier") - mean_t) * F.col("pct")).alias("stp"),
        F.sum(F.when(F.col("tier") == 1, F.col("pct"))).alias("pct_first"),
        F.max_by("pct", "tier").alias("pct_top"), F.max("tier").alias("top_tier"))
    high = shares.select(F.max("tier")).scalar()
    return per_genre.select(
        "genre", "tiers_heard",
        F.when(stt > 0, F.col("stp") / stt).alias("slope"),
        F.coalesce("pct_first", F.lit(0.0)).alias("pct_lowest_tier"),
        F.when(F.col("top_tier") == high, F.col("pct_top")).otherwise(F.lit(0.0)).alias("pct_highest_tier"),
        F.lit(n_tiers).alias("tiers"))


def tier_subgenres(profile: DataFrame, tree: DataFrame, per_tier: int = BUCKETS_PER_TIER) -> DataFrame:
    """How many subgenres each tier hears, and how many of them no other tier does.

    A subgenre has a parent in ``tree``.  Gives tier, lo, hi, subgenres, only_here, n (their
    occurrences) and pct (of the tier's occurrences of all genres; null without any).
    """
    heard = rollup_tiers(profile, per_tier).where(F.col("n") > 0)
    below = tree.where(F.col("parent").isNotNull()).select("genre", F.lit(True).alias("below"))
    spread = heard.groupBy("genre").agg(F.count("*").alias("tiers"))
    flagged = heard.join(below, "genre", "left").join(spread, "genre")
    counts = flagged.groupBy("tier").agg(
        F.count("below").alias("subgenres"), F.count(F.when(F.col("tiers") == 1, F.col("below"))).alias("only_here"),
        F.coalesce(F.sum(F.when(F.col("below"), F.col("n"))), F.lit(0)).alias("n"), F.sum("n").alias("total"))
    none = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    return tier_ranges(profile_ranges(profile), per_tier).join(counts, "tier", "left").select(
        "tier", "lo", "hi", none("subgenres"), none("only_here"), none("n"),
        (F.col("n").cast("double") * 100 / F.col("total")).alias("pct"))
