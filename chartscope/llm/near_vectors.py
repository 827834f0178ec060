"""Near-duplicate embeddings by random-hyperplane sign hashing.

The signs of a vector against random hyperplanes are its code in a table.  Vectors that share a
code in any of several tables are compared by their exact cosine in double precision, one block
of a table against another at a time.  Tasks return counts and local groups, never the pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartscope.llm.components import connected_components
from chartscope.llm.corpus import read_table, ship_package, stored

BLOCK = 1000  # vectors of one table and code that are compared at a time


def table_plan(n_vectors: int, cosine: float, bucket: int, miss: float) -> tuple[int, int]:
    """Hyperplanes per table, for about ``bucket`` vectors a code, and the number of tables
    after which a pair at ``cosine`` shares no code with a chance of at most ``miss``."""
    bits = min(30, max(4, round(math.log2(max(n_vectors, 1) / bucket + 1))))
    same = (1 - math.acos(cosine) / math.pi) ** bits
    return bits, math.ceil(math.log(miss) / math.log(1 - same))


def sign_codes(vectors: np.ndarray, bits: int, tables: int, seed: int) -> np.ndarray:
    planes = np.random.default_rng([seed, vectors.shape[1]]).standard_normal((vectors.shape[1], bits * tables))
    signs = (vectors @ planes > 0).reshape(len(vectors), tables, bits)
    return signs @ (1 << np.arange(bits))


def linked_pairs(left: pd.DataFrame, right: pd.DataFrame, table: int, cosine: float,
                 same: bool) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the pairs at or above ``cosine`` that share no code in an earlier table."""
    unpack = lambda frame: np.frombuffer(b"".join(frame["vector"]), "<f8").reshape(len(frame), -1)
    close = unpack(left) @ unpack(right).T >= cosine
    i, j = np.nonzero(np.triu(close, 1) if same else close)
    codes = lambda frame, rows: np.stack(frame["codes"].to_numpy())[rows, :table]
    new = ~(codes(left, i) == codes(right, j)).any(1) if table and len(i) else np.ones(len(i), bool)
    new &= left["vec_id"].to_numpy()[i] != right["vec_id"].to_numpy()[j]
    return i[new], j[new]


def link_vectors(vectors: DataFrame, cosine: float = 0.95, bucket: int = 100, miss: float = 1e-4,
                 seed: int = 1) -> DataFrame:
    """Per id of ``vectors`` (vec_id, embedding): n_links, component_id and kept.

    A missing, zero or non-finite vector, or one with a missing component, links with nothing;
    neither do vectors of different lengths.  Rows without an id are left out.  Rows that
    repeat an id are one vector in the result, which has the links of all of them.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    bits, tables = table_plan(vectors.count(), cosine, bucket, miss)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            width = batch["embedding"].map(len)
            for _, rows in batch.groupby(width):
                values = np.stack(rows["embedding"].to_numpy()).astype(float)
                with np.errstate(all="ignore"):
                    values = values / np.abs(values).max(1, keepdims=True)
                    values = values / np.linalg.norm(values, axis=1, keepdims=True)
                good = np.isfinite(values).all(1)
                values = values[good]
                yield pd.DataFrame({"vec_id": rows["vec_id"].to_numpy()[good], "width": values.shape[1],
                                    "vector": [v.tobytes() for v in values],
                                    "codes": list(sign_codes(values, bits, tables, seed))})

    usable = (vectors.where("vec_id is not null and size(embedding) > 0 and not exists(embedding, x -> x is null)")
              .select(F.col("vec_id").cast("long"), "embedding"))
    coded = stored(usable.mapInPandas(encode, "vec_id long, width int, vector binary, codes array<int>"), "vector-codes")
    key = ["width", "table", "code"]
    sizes = (coded.select("width", F.posexplode("codes").alias("table", "code")).groupBy(*key)
             .agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"), F.count("*").alias("members"))
             .where("members > 1"))
    placed = coded.select("*", F.posexplode("codes").alias("table", "code")).join(sizes, key)
    own = F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int")
    # Every block meets itself and each other block of its code once.
    meets = (placed.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")}))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        table, low, high = (int(group[c].iloc[0]) for c in ("table", "low", "high"))
        left, right = group[group["own"] == low], group[group["own"] == high]
        i, j = linked_pairs(left, right, table, cosine, low == high)
        ids, place = np.unique(np.concatenate([left["vec_id"].to_numpy()[i], right["vec_id"].to_numpy()[j]]),
                               return_inverse=True)
        a, b = place[:len(i)], place[len(i):]
        label = np.arange(len(ids))
        while True:
            before = label.copy()
            np.minimum.at(label, a, before[b])
            np.minimum.at(label, b, before[a])
            if (label == before).all():
                break
        return pd.DataFrame({"vec_id": ids, "links": np.bincount(place, minlength=len(ids)), "near": ids[label]})

    found = stored(meets.select("vec_id", "vector", "codes", "own", *key, "low", "high")
                   .groupBy(*key, "low", "high").applyInPandas(compare, "vec_id long, links long, near long"), "vector-links")
    links = found.groupBy("vec_id").agg(F.sum("links").alias("n_links"))
    components = connected_components(found.select(F.col("vec_id").alias("src"), F.col("near").alias("dst")))
    return (vectors.where("vec_id is not null").select(F.col("vec_id").cast("long")).distinct()
            .join(links, "vec_id", "left")
            .join(components.withColumnsRenamed({"node": "vec_id", "label": "component_id"}), "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components among all embeddings."""
    return link_vectors(read_table(spark, data_dir, "embeddings"))
