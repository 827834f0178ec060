"""A Merkle tree over the rows of a table, with a proof for every row.

Rows are leaves, ordered within the trees of a forest; the trees' roots are the leaves of one
more tree.  A tree is cut into aligned blocks that one task can hold.  The blocks then swap
roots as in a butterfly network: in each round the blocks whose numbers differ in one digit
meet, and each of them hashes the same parent.  After the last round every block knows the root
and all steps above it, so nothing has to be passed down the tree.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartscope.llm.corpus import id_remainder, read_table, ship_package, stored

OWN = "*"  # stands for the proven node among the digests of a step
ROW_BITS = 33  # of monotonically_increasing_id, below the number of the partition


def row_digest(*fields: Column) -> Column:
    """SHA-256 of values in turn, each as its length in bytes, a colon and its text, or '-' for null."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
                             for text in texts)), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` leads to along ``path``."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.replace(step, F.lit(OWN), node), 256))


def siblings(path: Column) -> Column:
    """All digests of a path, joined from the leaf up and from left to right."""
    return F.replace(F.array_join(path, ""), F.lit(OWN), F.lit(""))


def hashed_levels(nodes: list[str], fanout: int, height: int | None) -> tuple[str, list[list[str]]]:
    """The node above ``nodes`` and, level by level, each node's step.

    ``height`` levels are hashed, or as many as leave one node.
    """
    steps: list[list[str]] = []
    while len(nodes) > 1 if height is None else len(steps) < height:
        runs = [nodes[at:at + fanout] for at in range(0, len(nodes), fanout)]
        steps.append(["".join([*run[:k], OWN, *run[k + 1:]]) for run in runs for k in range(len(run))])
        nodes = [hashlib.sha256("".join(run).encode()).hexdigest() for run in runs]
    return nodes[0], steps


def with_places(leaves: DataFrame, order: str) -> DataFrame:
    """Add place, a leaf's position in its tree by ``order`` (null first, ties by digest), and
    size, the tree's number of leaves.

    Ranges of leaves are numbered in their partitions and shifted by what lies before these, so
    a tree with most of the leaves is spread like any other.
    """
    by = ["tree", order, "leaf"]
    rows = stored(leaves.repartitionByRange(*by).sortWithinPartitions(*by)
                  .withColumn("row", F.monotonically_increasing_id()), "merkle-leaves")
    rows = rows.withColumn("part", F.shiftright("row", ROW_BITS))
    runs = rows.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    shifts = runs.select("tree", "part", F.sum("n").over(tree).alias("size"),
                         (F.sum("n").over(tree.orderBy("part")) - F.col("n") - F.col("first")).alias("shift"))
    return rows.join(shifts, ["tree", "part"]).withColumn("place", F.col("row") + F.col("shift")).drop("row", "part", "shift")


def swap_roots(blocks: DataFrame, fanout: int) -> DataFrame:
    """Let the blocks of every tree (tree, block, blocks, root) learn its root and their path to it.

    In a round, each run of ``width`` blocks has one root, which all of them know.  Block k of a
    run meets block k of the neighbouring runs, ``fanout`` at most.  A last run may be shorter;
    its blocks also stand in for those that it lacks.
    """
    names = [name for name in blocks.columns if name != "root"]
    blocks = stored(blocks.withColumn("path", F.array().cast("array<string>")), "merkle-blocks")
    most, width = blocks.agg(F.max("blocks")).first()[0] or 0, 1
    while width < most:
        own = F.col("block") % width
        length = F.least(F.lit(width), F.col("blocks") - F.col("block") + own)
        places = F.when(F.col("blocks") > width, F.sequence(own, F.lit(width - 1).cast("long"), length)).otherwise(F.array(own))
        sent = (blocks.withColumns({"at": F.explode(places), "digit": F.floor(F.col("block") / width) % fanout,
                                    "run": F.floor(F.col("block") / (width * fanout))})
                .withColumn("path", F.when(F.col("at") == own, F.col("path"))))
        met = F.array_sort(F.collect_list(F.struct("digit", "root")).over(Window.partitionBy("tree", "run", "at")))
        step = F.array_join(F.transform("met", lambda x: F.when(x.digit == F.col("digit"), OWN).otherwise(x.root)), "")
        grows = F.col("blocks") > width
        blocks = stored(sent.withColumn("met", met).where(F.col("path").isNotNull()).select(
            *names, F.when(grows, F.sha2(F.array_join("met.root", ""), 256)).otherwise(F.col("root")).alias("root"),
            F.when(grows, F.concat("path", F.array(step))).otherwise(F.col("path")).alias("path")), "merkle-blocks")
        width *= fanout
    return blocks


def prove_leaves(leaves: DataFrame, order: str, fanout: int = 2, height: int = 14) -> DataFrame:
    """Add subroot, root and path to ``leaves``.

    ``leaves`` has tree (a string, not null), ``order`` and leaf (a hexadecimal digest); further
    columns stay, except those named like the added ones or place, size, block, row and part.
    While a level has several nodes, each run of ``fanout`` (the last may be shorter) is hashed into
    one; what remains is the subroot of the tree, and the subroots, ordered by tree, lead to the root
    in the same way.  A tree of one leaf has that leaf as subroot.  ``path`` holds a step for each
    level: the digests of the run with ``*`` in place of the proven node.  Repeated rows are leaves
    of their own.  Blocks have ``fanout ** height`` leaves, so one task never holds more.
    """
    ship_package(leaves.sparkSession)
    size = fanout ** height
    names = leaves.columns
    rows = (with_places(leaves, order).withColumn("block", F.floor(F.col("place") / size))
            .withColumn("blocks", F.ceil(F.col("size") / size)))

    def levels(block: pa.Table) -> tuple[pa.Table, str, list[list[str]]]:
        block = block.sort_by("place")
        alone = block["blocks"][0].as_py() == 1
        return block, *hashed_levels(block["leaf"].to_pylist(), fanout, None if alone else height)

    def block_root(block: pa.Table) -> pa.Table:
        block, root, _ = levels(block)
        return block.select(["tree", "block", "blocks"]).slice(0, 1).append_column("root", pa.array([root]))

    def paths(block: pa.Table, above: pa.Table) -> pa.Table:
        block, _, steps = levels(block)
        top = above["path"][0].as_py()
        found = [[step[i // fanout ** level] for level, step in enumerate(steps)] + top for i in range(len(block))]
        same = {name: pa.array([above[name][0].as_py()] * len(block)) for name in ("subroot", "root")}
        return pa.table({**{name: block[name] for name in names}, **same, "path": pa.array(found, pa.list_(pa.string()))})

    key = ["tree", "block"]
    roots = (rows.select(*key, "blocks", "place", "leaf").groupBy(*key)
             .applyInArrow(block_root, "tree string, block long, blocks long, root string"))
    blocks = swap_roots(roots, fanout)
    subroots = blocks.where("block = 0").select(F.lit("").alias("tree"), F.col("tree").alias("of"), F.col("root").alias("leaf"))
    tops = swap_roots(with_places(subroots, "of").select("tree", "of", F.col("place").alias("block"), F.col("size").alias("blocks"),
                                                         F.col("leaf").alias("root")), fanout)
    above = (blocks.select("tree", "block", F.col("root").alias("subroot"), "path")
             .join(tops.select(F.col("of").alias("tree"), "root", F.col("path").alias("top")), "tree")
             .select(*key, "subroot", "root", F.concat("path", "top").alias("path")))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in leaves.schema)
    return (rows.groupBy(*key).cogroup(above.groupBy(*key))
            .applyInArrow(paths, f"{schema}, subroot string, root string, path array<string>"))


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prove every document, then check the proofs on documents of which every seventh, by the
    checksum of its id, has a character count that is off by one."""
    docs = read_table(spark, data_dir, "documents")
    fields = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars", "text")]
    changed = [F.col("n_chars").cast("decimal(38,0)") + 1 if i == 3 else field for i, field in enumerate(fields)]
    # An unknown language comes before all others, also before an empty name.
    leaves = stored(docs.select(
        "doc_id", F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")).alias("tree"), row_digest(*fields).alias("leaf"),
        F.when(id_remainder(F.col("doc_id"), 7) == 0, row_digest(*changed)).alias("changed")), "merkle-digests")
    proven = prove_leaves(leaves, "doc_id")
    return (proven.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings(F.col("path")), 256).alias("proof_sha256"),
                          folded(F.coalesce("changed", "leaf"), F.col("path")).alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
