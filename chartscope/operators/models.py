"""Model-based analyses of area genre mixes: taste clusters, predicting the indicator from
genre shares, and permutation tests of genre-indicator correlations.

Feature vectors have one slot per genre heard anywhere, so their width is bounded by the
vocabulary, while the number of areas grows with the data; Spark ML fits the models across
the cluster.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartscope.operators.analysis import entity_shares
from chartscope.operators.ranking import rank_entities
from chartscope.session import materialize


def share_vectors(genre_counts: DataFrame) -> DataFrame:
    """One dense vector of genre shares per area: entity, features.

    Genre slots are numbered over the distinct genres (at most the vocabulary size).
    """
    shares = materialize(entity_shares(genre_counts))
    genres = shares.select("genre").distinct()
    slots = genres.select("genre", (F.row_number().over(Window.orderBy("genre")) - 1).alias("slot"))
    width = genres.select(F.count("*")).scalar()
    # Each share follows the zeros of the slots since the one before, so an area costs one pass;
    # a last entry without a share closes the vector.
    entries = F.sort_array(F.collect_list(F.struct("slot", "share")))
    per_entity = (shares.join(slots, "genre").groupBy("entity").agg(entries.alias("m"))
                  .withColumn("width", width))
    closed = F.concat("m", F.array(F.struct(F.col("width").cast("int").alias("slot"), F.lit(None).cast("double").alias("share"))))
    per_entity = per_entity.select("entity", closed.alias("m"))
    dense = F.flatten(F.transform("m", lambda entry, i: F.concat(
        F.array_repeat(F.lit(0.0), entry["slot"] - F.coalesce(F.get("m", i - 1)["slot"], F.lit(-1)) - 1),
        F.when(entry["share"].isNull(), F.array().cast("array<double>")).otherwise(F.array(entry["share"])))))
    return materialize(per_entity.select("entity", array_to_vector(dense).alias("features")))


def held_out(entity) -> F.Column:
    """True for the areas whose SHA-256 of the UTF-8 name is 0 mod 5.

    16 is 1 mod 5, so a hexadecimal number is congruent mod 5 to the sum of its digits.
    """
    digits = F.split(F.sha2(entity, 256), "")
    total = F.aggregate(digits, F.lit(0).cast("bigint"),
                        lambda acc, d: acc + F.conv(d, 16, 10).cast("bigint"))
    return (total % 5) == 0


def entity_genre_clusters(genre_counts: DataFrame, tiers_of_entities: DataFrame,
                          k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster areas by genre mix (k-means) and relate clusters to indicator tiers.

    One row per (cluster, tier): the areas of the cluster in that tier and their share of
    the cluster; tier is null for areas without an indicator value.
    """
    vectors = share_vectors(genre_counts)
    if vectors.isEmpty():
        return vectors.sparkSession.createDataFrame([], "cluster int, tier int, areas bigint, pct double")
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(vectors)
    clustered = model.transform(vectors).select("entity", F.col("cluster").cast("int"))
    with_tier = clustered.join(tiers_of_entities.select("entity", "tier"), "entity", "left")
    counts = with_tier.groupBy("cluster", "tier").agg(F.count("*").alias("areas"))
    size = F.sum("areas").over(Window.partitionBy("cluster"))
    return counts.select("cluster", "tier", "areas", (F.col("areas") * 100.0 / size).alias("pct"))


def indicator_from_genre_shares(genre_counts: DataFrame, values: DataFrame,
                                reg_param: float = 0.001, elastic_net: float = 0.0) -> DataFrame:
    """Fit a regularised linear model of the value on genre shares; predict held-out areas."""
    data = share_vectors(genre_counts).join(values.select("entity", F.col("value").alias("label")), "entity")
    data = data.withColumn("held_out", held_out(F.col("entity")))
    if data.where(~F.col("held_out")).isEmpty():
        return data.sparkSession.createDataFrame([], "entity string, value double, predicted double")
    model = LinearRegression(regParam=reg_param, elasticNetParam=elastic_net,
                             featuresCol="features", labelCol="label").fit(data.where(~F.col("held_out")))
    scored = model.transform(data.where(F.col("held_out")))
    return scored.select("entity", F.col("label").alias("value"), F.col("prediction").alias("predicted"))


def correlation_significance(genre_counts: DataFrame, values: DataFrame,
                             permutations: int = 199, seed: int = 11) -> DataFrame:
    """Per genre, r and a two-sided permutation p-value (1 + #{|r_b| >= |r|}) / (B + 1).

    Permuting the values among areas leaves their mean and spread unchanged, so only the
    cross term is recomputed per permutation.  Permutation b gives the area at position p in
    value order the value of the area at position p in hash order for b.
    """
    # The area-by-genre shares feed several aggregates; materialise them once.
    shares = materialize(entity_shares(genre_counts).join(values.select("entity", "value"), "entity"))
    areas = shares.select("entity", "value").distinct()
    n_areas = areas.select(F.count("*")).scalar()
    mean_y = areas.select(F.avg("value")).scalar()
    syy = areas.select(F.sum((F.col("value") - mean_y) ** 2)).scalar()
    value_varies = areas.select(F.min("value") < F.max("value")).scalar()
    per_genre = shares.groupBy("genre").agg(
        F.count("*").alias("entities"), F.sum("share").alias("sum_x"),
        (F.min("share") < F.max("share")).alias("share_varies"))
    sxx_terms = (shares.join(per_genre, "genre")
                 .withColumn("mean_x", F.col("sum_x") / n_areas)
                 .groupBy("genre", "entities", "mean_x", "share_varies")
                 .agg(F.sum((F.col("share") - F.col("mean_x")) ** 2).alias("sxx_present")))
    # Rounding can leave the squares of a constant just above 0, so its extremes decide.
    varies = value_varies & (F.col("share_varies") | (F.col("entities") < n_areas))
    sxx = sxx_terms.select("genre", "entities", varies.alias("varies"),
                           (F.col("sxx_present") + (n_areas - F.col("entities")) * F.col("mean_x") ** 2).alias("sxx"))

    # One ranking numbers the areas of all permutations; each has n_areas of them in a row.
    draws = areas.select(F.struct("entity", "value").alias("donor"),
                         F.explode(F.sequence(F.lit(1), F.lit(permutations))).alias("b"))
    draws = draws.select("donor", F.struct("b", F.xxhash64(F.lit(seed), "b", "donor.entity").alias("hash")).alias("draw"))
    donors = rank_entities(draws, value_col="draw", key_col="donor").select(
        (F.col("rnk") - (F.col("draw.b") - 1) * n_areas).alias("rnk"), "draw.b", "donor.value")
    received = donors.groupBy("rnk").agg(F.collect_list(F.struct("b", "value")).alias("received"))
    # Round 0 keeps the observed pairing.
    own = F.array(F.struct(F.lit(0).alias("b"), "value"))
    paired = rank_entities(areas).join(received, "rnk").select("entity", F.concat(own, "received").alias("rounds"))

    cross = (shares.select("entity", "genre", "share").join(paired, "entity")
             .select("genre", "share", F.inline("rounds").alias("b", "perm_value"))
             .groupBy("genre", "b")
             .agg(F.sum(F.col("share") * (F.col("perm_value") - mean_y)).alias("sxy")))
    r = (cross.join(sxx, "genre")
         .select("genre", "entities", "b",
                 F.when(F.col("varies") & (F.col("sxx") > 0) & (syy > 0), F.col("sxy") / F.sqrt(F.col("sxx") * syy)).alias("r")))
    observed = r.where(F.col("b") == 0).select("genre", "entities", F.col("r").alias("r_obs"))
    null_rounds = r.where(F.col("b") > 0).select("genre", "b", F.col("r").alias("r_b"))
    exceed = (null_rounds.join(observed, "genre")
              .groupBy("genre").agg(F.count(F.when(F.abs("r_b") >= F.abs("r_obs") - 1e-12, True)).alias("hits")))
    return (observed.join(exceed, "genre", "left")
            .select("genre", "entities", F.col("r_obs").alias("r"),
                    F.when(F.col("r_obs").isNotNull(),
                           (F.coalesce("hits", F.lit(0)) + 1) / F.lit(permutations + 1)).alias("p_value"),
                    F.lit(permutations).alias("permutations")))
