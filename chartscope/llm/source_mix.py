"""Mix the sources of a corpus to target weights, in blocks of equal token count.

Documents are dealt into shards by a seeded hash, those of a small source into few, so that
rounding to whole blocks stays small beside its share of a shard.  Inside a shard the documents of one source,
in hash order, form a stream of tokens that is cut into blocks.  Sainte-Laguë apportionment
turns the targets into a whole number of blocks per source and shard: the block with the next
highest quotient votes / (2 seats + 1) is granted until the shard is full.  The granted blocks
are spread over the stream from a seeded start.  Where a document lies in its stream then says
how many of its tokens are taken, without a row for each block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartscope.llm.corpus import read_table, stored

WORDS = r"[^\x20\x09-\x0D]+"
WEIGHTS = [5, 2, 1]  # of the sources in code point order, repeating
STREAM = ["shard", "source"]
STREAM_BLOCKS = 1000  # that a source has in each of its shards, if it has more than one


def source_targets(sizes: DataFrame, share: float = 1.5, most: float = 2.0,
                   weights: list[int] | None = None) -> DataFrame:
    """Per source of ``sizes`` (source, size): source_size and target.

    The targets add up to ``share`` of all tokens in proportion to the weights.  A source
    stops at ``most`` times its size and the others share the excess.  With the sources in
    ascending order of the fill level size / weight at which they stop, the level of the rest
    follows from running sums.
    """
    weights = weights or WEIGHTS
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    limit = F.col("source_size") * F.lit(float(most))
    order = Window.orderBy((limit / F.col("weight")), "place")
    before, all_rows = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    wanted = F.sum("source_size").over(all_rows) * F.lit(float(share))
    level = ((wanted - F.coalesce(F.sum(limit).over(before), F.lit(0.0)))
             / (F.sum("weight").over(all_rows) - F.coalesce(F.sum("weight").over(before), F.lit(0))))
    ranked = (totals.withColumn("place", place).withColumn("weight", weight)
              .withColumn("level", level).withColumn("stops", F.col("level") * F.col("weight") >= limit))
    # The first source that doesn't stop sets the level of itself and all after it.
    first_open = F.min(F.when(~F.col("stops"), F.struct(limit / F.col("weight"), "place", "level"))).over(all_rows)
    return (ranked.withColumn("target", F.least(limit, F.coalesce(
        first_open["level"] * F.col("weight"), limit)))
        .select("source", "source_size", "target"))


def block_quotas(supply: DataFrame) -> DataFrame:
    """Sainte-Laguë seats for ``supply`` (shard, source, votes, blocks): adds quota.

    A shard grants its votes, rounded, as whole blocks, at most twice ``blocks`` to a source.
    Every quotient above all votes / (2 seats - sources) wins and none below all votes /
    (2 seats + sources) does, so only the few between them are ranked.
    """
    shard = Window.partitionBy("shard")
    votes, seats, parties = F.col("votes"), F.col("seats"), F.col("parties")
    upto = lambda quotient: F.floor((votes / quotient + 1) / 2)
    bounded = (supply.withColumn("total", F.sum("votes").over(shard))
               .withColumn("seats", F.round(F.col("total")))
               .withColumn("parties", F.count("*").over(shard))
               .withColumn("sure", F.when(seats * 2 > parties, upto(F.col("total") / (seats * 2 - parties))).otherwise(0))
               .withColumn("last", upto(F.col("total") / (seats * 2 + parties)) + 1)
               .withColumn("sure", F.least("sure", F.col("blocks") * 2))
               .withColumn("last", F.least("last", F.col("blocks") * 2)))
    open_seats = bounded.where(F.col("last") > F.col("sure")).select(
        *STREAM, "votes", "seats", F.explode(F.sequence("sure", F.col("last") - 1)).alias("seat"))
    left = bounded.groupBy("shard").agg((F.first("seats") - F.sum("sure")).alias("left"))
    ranked = open_seats.withColumn("place", F.row_number().over(
        shard.orderBy(F.desc(votes / (F.col("seat") * 2 + 1)), F.col("source").asc_nulls_last())))
    won = (ranked.join(left, "shard").where(F.col("place") <= F.col("left"))
           .groupBy(F.col("shard").alias("in_shard"), F.col("source").alias("winner")).agg(F.count("*").alias("won")))
    same = (F.col("shard") == F.col("in_shard")) & F.col("source").eqNullSafe(F.col("winner"))
    return (bounded.join(won, same, "left")
            .select(*STREAM, "blocks", (F.col("sure") + F.coalesce("won", F.lit(0))).cast("long").alias("quota")))


def _taken_before(position: Column, block_size: int) -> Column:
    """Tokens taken among the first ``position`` ones of a stream.

    Of the first b blocks, floor((b * quota + start) / blocks) are taken, counting repeats.
    """
    count = lambda b: F.floor((b * F.col("quota") + F.col("start")) / F.col("blocks"))
    block = F.floor(position / block_size)
    rest = position - block * block_size
    return count(block) * block_size + (count(block + 1) - count(block)) * rest


def mix_sources(docs: DataFrame, share: float = 1.5, weights: list[int] | None = None,
                block_size: int = 32, shard_size: int = 2_000_000, seed: int = 7) -> DataFrame:
    """Per row of ``docs`` (doc_id, text, source): doc_id, source, size, source_size, target
    and taken, the tokens that the mix takes of it, at most twice its size.

    Tokens are words; a missing text has none.  A missing source is a source of its own.
    Repeated rows are placed like any others, next to each other.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORDS)), F.lit(0)).cast("long")
    sizes = stored(docs.select(F.col("doc_id").cast("long"), "source", size.alias("size")), "mix-sizes")
    targets = stored(source_targets(sizes, share, weights=weights), "mix-targets")
    total = sizes.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    shards = total // shard_size + 1
    spread = targets.select(F.col("source").alias("of"), F.greatest(F.lit(1), F.least(
        F.lit(shards), F.floor(F.col("source_size") / (block_size * STREAM_BLOCKS)))).alias("spread"))
    first = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(shards))
    dealt = (sizes.join(spread, F.col("source").eqNullSafe(F.col("of"))).drop("of")
             .withColumn("order", F.xxhash64(F.lit(seed), "doc_id"))
             .withColumn("shard", F.pmod(first + F.pmod("order", "spread"), F.lit(shards))).drop("spread"))
    supply = (dealt.groupBy(*STREAM).agg(F.sum("size").alias("tokens")).where("tokens > 0")
              .withColumnRenamed("source", "of"))
    supply = (supply.join(targets, supply["of"].eqNullSafe(targets["source"])).select(
        "shard", "source", "source_size", "target", F.ceil(F.col("tokens") / block_size).alias("blocks"),
        (F.col("tokens") * F.col("target") / F.col("source_size") / block_size).alias("votes")))
    quotas = block_quotas(supply).withColumn(
        "start", F.pmod(F.xxhash64(F.lit(seed), "shard", "source"), F.col("blocks")))
    stream = Window.partitionBy(*STREAM).orderBy("order", "doc_id", "size")
    placed = dealt.withColumn("stop", F.sum("size").over(stream.rowsBetween(Window.unboundedPreceding, 0)))
    plan = quotas.withColumnsRenamed({"shard": "of_shard", "source": "of_source"})
    of_source = targets.withColumnRenamed("source", "of")
    taken = _taken_before(F.col("stop"), block_size) - _taken_before(F.col("stop") - F.col("size"), block_size)
    return (placed
            .join(plan, (F.col("shard") == F.col("of_shard")) & F.col("source").eqNullSafe(F.col("of_source")), "left")
            .join(of_source, F.col("source").eqNullSafe(F.col("of")))
            .select("doc_id", "source", "size", "source_size", "target",
                    F.coalesce(taken, F.lit(0)).cast("long").alias("taken")))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the weighted mix of the sources takes."""
    return mix_sources(read_table(spark, data_dir, "documents")).drop("source")
