"""Genre co-occurrence: which genres are tagged together on the same tracks, and families
of genres that hang together.

A track's genres are the distinct vocabulary terms among its tags.  Tracks with the same
genre set are first counted together, so pairs are generated once per distinct set (hit
tracks and common sets collapse), from a list bounded by the tags a response carries.
Families are connected components found by min-label propagation; the graph has at most
one node per vocabulary term.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartscope.functions.text import normalize_tag
from chartscope.operators.vocabulary import keep_vocabulary_terms
from chartscope.session import materialize

KEY = ["item_id", "artist", "title"]


def item_genre_sets(catalog: DataFrame, vocab: DataFrame) -> DataFrame:
    """Per usable request key, the sorted distinct genres of its tags."""
    usable = catalog.where(F.col("lookup_id").isNotNull())
    exploded = usable.select(*KEY, F.explode("tags").alias("tag"))
    norms = exploded.select(*KEY, normalize_tag(F.col("tag")).alias("norm"))
    genres = keep_vocabulary_terms(norms, vocab)
    return genres.groupBy(*KEY).agg(F.sort_array(F.collect_set("genre")).alias("genres"))


def _counted_sets(catalog: DataFrame, vocab: DataFrame) -> DataFrame:
    """Every distinct set of genres that tracks carry, with the number of such tracks."""
    return item_genre_sets(catalog, vocab).groupBy("genres").agg(F.count("*").alias("items"))


def _pairs_of_sets(sets: DataFrame) -> DataFrame:
    pairs = sets.where(F.size("genres") >= 2).select("items", F.explode(F.expr(
        "flatten(transform(sequence(1, size(genres) - 1), i -> "
        "transform(slice(genres, i + 1, size(genres) - i), b -> "
        "named_struct('genre_a', genres[i - 1], 'genre_b', b))))")).alias("p"))
    return (pairs.groupBy(F.col("p.genre_a").alias("genre_a"), F.col("p.genre_b").alias("genre_b"))
            .agg(F.sum("items").alias("items")))


def genre_cooccurrence_pairs(catalog: DataFrame, vocab: DataFrame) -> DataFrame:
    """Distinct tracks per unordered genre pair (genre_a < genre_b)."""
    return _pairs_of_sets(_counted_sets(catalog, vocab))


def genre_tree(catalog: DataFrame, vocab: DataFrame, min_items: int = 5) -> DataFrame:
    """Which genre is a subgenre of which: genre, items, parent, root, depth.

    A genre lies below another if more than half of its tracks carry the other one too, but at
    most half of the other's tracks carry it, and at least ``min_items`` tracks carry both.  Its
    parent is the smallest genre above it (of equals, the first by name).  A parent always has
    more tracks, so there are no cycles.  Roots are found by jumping to the ancestor's ancestor,
    which takes as many rounds as the depth has binary digits.
    """
    sets = materialize(_counted_sets(catalog, vocab))
    items = materialize(sets.select(F.explode("genres").alias("genre"), "items").groupBy("genre").agg(F.sum("items").alias("items")))
    pairs = _pairs_of_sets(sets).where(F.col("items") >= min_items)
    either = pairs.select(F.explode(F.array(
        F.struct(F.col("genre_a").alias("above"), F.col("genre_b").alias("genre")),
        F.struct(F.col("genre_b").alias("above"), F.col("genre_a").alias("genre")))).alias("p"), F.col("items").alias("both"))
    above = (either.select("p.above", "p.genre", "both").join(items, "genre")
             .join(items.select(F.col("genre").alias("above"), F.col("items").alias("above_items")), "above")
             .where((2 * F.col("both") > F.col("items")) & (2 * F.col("both") <= F.col("above_items"))))
    parents = above.groupBy("genre").agg(F.min(F.struct("above_items", "above"))["above"].alias("parent"))
    tree = materialize(items.join(parents, "genre", "left").select(
        "genre", "items", "parent", F.coalesce("parent", "genre").alias("root"),
        F.col("parent").isNotNull().cast("int").alias("depth")))
    climbed, before = tree.select(F.sum("depth")).first()[0], None
    while climbed != before:
        ancestors = tree.select(F.col("genre").alias("root"), F.col("root").alias("next"), F.col("depth").alias("more"))
        tree = materialize(tree.join(ancestors, "root").select(
            "genre", "items", "parent", F.col("next").alias("root"), (F.col("depth") + F.col("more")).alias("depth")))
        climbed, before = tree.select(F.sum("depth")).first()[0], climbed
    return tree


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of an undirected graph (src, dst) with the smallest node reachable.

    Each round gives every node the smallest label among itself and its neighbours, and then
    the label of the node that its label names, which halves long chains.  It ends when no
    label changes.  Labels are checkpointed every round so that the plan does not grow.
    """
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = materialize(both.distinct())
    labels = both.select(F.col("src").alias("node")).distinct().withColumn("label", F.col("node"))
    labels = materialize(labels)
    while True:
        offers = (both.join(labels.withColumnRenamed("node", "src"), "src")
                  .select(F.col("dst").alias("node"), "label"))
        nearest = labels.unionByName(offers).groupBy("node").agg(F.min("label").alias("label"))
        ahead = labels.select(F.col("node").alias("label"), F.col("label").alias("next"))
        updated = materialize(nearest.join(ahead, "label").select("node", F.least("label", "next").alias("label")))
        changed = (updated.join(labels.withColumnRenamed("label", "old"), "node")
                   .where(F.col("label") != F.col("old")).limit(1).count())
        labels = updated
        if changed == 0:
            break
    return labels


def genre_cooccurrence_components(pairs: DataFrame, min_items: int = 5) -> DataFrame:
    """Genre families: components of the graph of pairs with at least ``min_items`` tracks."""
    edges = pairs.where(F.col("items") >= min_items).select(
        F.col("genre_a").alias("src"), F.col("genre_b").alias("dst"))
    labels = connected_components(edges)
    sizes = labels.groupBy("label").agg(F.count("*").alias("size"))
    return (labels.join(sizes, "label")
            .select(F.col("node").alias("genre"), F.col("label").alias("component"), "size"))
