"""Tracks that are known under a nearly equal artist and title.

Two names are compared by the words they share.  If at least a share ``least`` of all their words
is common, then one of the rarest words of each is common too: as many as may be missing, plus
one.  Tracks are therefore joined on such a word of the artist together with one of the title, and
only these candidates are compared, never all pairs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartscope.operators.catalog import item_tags
from chartscope.session import materialize
from chartscope.sources.lookup_log import parse_track_lookups

PARTS = ["artist", "title"]


def name_words(name: Column) -> Column:
    """The different words of a name in lower case: runs of letters, combining marks and digits."""
    found = F.regexp_extract_all(F.lower(name), F.lit(r"[\p{L}\p{M}\p{Nd}]+"), F.lit(0))
    return F.sort_array(F.array_distinct(F.coalesce(found, F.array().cast("array<string>"))))


def word_similarity(a: Column, b: Column) -> Column:
    """Words in both names divided by the words in either."""
    both = F.size(F.array_intersect(a, b))
    return both / (F.size(a) + F.size(b) - both)


def _with_rare_words(names: DataFrame, least: float) -> DataFrame:
    """Add ``key``: one row for each rare word of the artist with each rare word of the title.

    Words are ranked by how many of ``names`` hold them, the rarest first.
    """
    counted = []
    for part in PARTS:
        words = names.select("id", F.explode(f"{part}_words").alias("word"))
        # A word of many names is counted, and joined, once for each task and not for each name.
        frequent = words.groupBy("word").agg(F.count("*").alias("names"))
        ranked = (words.join(frequent, "word").groupBy("id")
                  .agg(F.sort_array(F.collect_list(F.struct("names", "word"))).alias("ranked")))
        n = F.size("ranked")
        keep = n - F.ceil(F.round(n * F.lit(least), 9)).cast("int") + 1
        counted.append(ranked.select("id", F.slice("ranked.word", F.lit(1), keep).alias(f"{part}_keys")))
    keyed = reduce(lambda left, right: left.join(right, "id"), counted, names)
    return keyed.withColumn("artist_key", F.explode("artist_keys")).withColumn("title_key", F.explode("title_keys")).drop(
        "artist_keys", "title_keys")


def near_name_tags(plan: DataFrame, lookups: DataFrame, least: float = 0.8) -> DataFrame:
    """artist, title, lookup_id, similarity and tags of tracks that only a near name finds.

    ``plan`` holds the track requests (kind, artist, title).  Those by name without a usable lookup
    take the usable lookup, with or without an id, whose artist and title are both most alike, at
    least by ``least``; of equals the latest, then the one with the larger id.
    """
    parsed = parse_track_lookups(lookups)
    found = item_tags(parsed, parsed=True).where("lookup_id is not null and item_id is null").select(
        F.col("artist").alias("_artist"), F.col("title").alias("_title"))
    asked = plan.where("kind = 'name'").select(*PARTS)
    wanted = asked.join(found, asked.artist.eqNullSafe(found._artist) & asked.title.eqNullSafe(found._title), "left_anti")
    words = [name_words(F.col(part)).alias(f"{part}_words") for part in PARTS]
    both = [f"{part}_words" for part in PARTS]
    # Names with the same words are alike to the same degree, so only the latest lookup of them counts.
    offered = (parsed.where("usable").select(*words, F.struct("fetched_at", "lookup_id", "tags").alias("lookup"))
               .groupBy(*both).agg(F.max("lookup").alias("lookup")))
    wanted = wanted.select(*words, F.struct(*PARTS).alias("track"))
    groups = wanted.select(*both).distinct().select(*both, F.lit(None).cast("struct<fetched_at:timestamp,lookup_id:bigint,tags:array<string>>").alias("lookup"))
    sides = materialize(groups.withColumn("asks", F.lit(True)).unionByName(offered.withColumn("asks", F.lit(False)))
                        .where((F.size(both[0]) > 0) & (F.size(both[1]) > 0)).withColumn("id", F.monotonically_increasing_id()))
    keyed = materialize(_with_rare_words(sides.select("id", "asks", *both), least))
    asks = keyed.where("asks").select("id", "artist_key", "title_key", *(F.col(c).alias(f"my_{c}") for c in both))
    offers = keyed.where("not asks").select(F.col("id").alias("offer"), "artist_key", "title_key", *both)
    alike = F.least(*(word_similarity(F.col(f"my_{c}"), F.col(c)) for c in both))
    pairs = (asks.join(offers, ["artist_key", "title_key"]).withColumn("similarity", alike).where(F.col("similarity") >= least)
             .select("id", "offer", "similarity").distinct())
    best = (pairs.join(sides.select(F.col("id").alias("offer"), "lookup"), "offer").groupBy("id")
            .agg(F.max(F.struct("similarity", "lookup")).alias("best")))
    named = sides.where("asks").select("id", *both).join(best, "id")
    return wanted.join(named, both).select("track.artist", "track.title", "best.lookup.lookup_id", "best.similarity", "best.lookup.tags")
