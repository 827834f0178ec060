"""Merkle proofs against trees that are built row by row.  All rows are made up for the tests."""

from __future__ import annotations

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from chartscope.llm import merkle_manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, leaf string, path string"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def field(value) -> str:
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def tree(nodes: list[str], fanout: int) -> tuple[str, list[list[str]]]:
    """Root and, for each leaf, its siblings from the leaf up."""
    others: list[list[str]] = [[] for _ in nodes]
    owners = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(at, min(at + fanout, len(nodes))) for at in range(0, len(nodes), fanout)]
        for run in runs:
            for k in run:
                for leaf in owners[k]:
                    others[leaf] += [nodes[i] for i in run if i != k]
        owners = [[leaf for k in run for leaf in owners[k]] for run in runs]
        nodes = [digest(*(nodes[k] for k in run)) for run in runs]
    return nodes[0], others


def documents() -> list[tuple]:
    rows = [(i * 3, f"text {i} ü" * (i % 4), "en", f"s{i % 3}", i, "x", None) for i in range(45)]
    rows += [(1000 + i, None, lang, None, None, None, None) for i, lang in enumerate(["de", None, "", "fr", "fr", "ß", "de"])]
    return rows


def expected(rows: list[tuple], fanout: int) -> dict[int, tuple]:
    leaves = {row[0]: digest(*map(field, (row[0], row[3], row[2], row[4], row[1]))) for row in rows}
    langs = sorted({row[2] for row in rows}, key=lambda x: (x is not None, (x or "").encode()))
    groups = [sorted(row[0] for row in rows if row[2] == lang) for lang in langs]
    trees = [tree([leaves[i] for i in group], fanout) for group in groups]
    root, above = tree([subroot for subroot, _ in trees], fanout)
    return {i: (leaves[i], subroot, root, digest(*own, *above[g]))
            for g, (group, (subroot, others)) in enumerate(zip(groups, trees)) for i, own in zip(group, others)}


@pytest.mark.parametrize("fanout, height", [(2, 2), (3, 1), (2, 14)])
def test_blocks_of_any_size_give_the_same_proofs(spark, fanout, height):
    rows = documents()
    docs = spark.createDataFrame(rows, SCHEMA)
    leaves = docs.select("doc_id", F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")).alias("tree"),
                         merkle_manifest.row_digest(*(F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text"))).alias("leaf"))
    proven = merkle_manifest.prove_leaves(leaves, "doc_id", fanout, height)
    got = proven.select("doc_id", "leaf", "subroot", "root", F.sha2(merkle_manifest.siblings(F.col("path")), 256).alias("proof"),
                        merkle_manifest.folded(F.col("leaf"), F.col("path")).alias("folded")).collect()
    assert {row.doc_id: tuple(row)[1:5] for row in got} == expected(rows, fanout)
    assert len(got) == len(rows) and all(row.folded == row.root for row in got)
    assert merkle_manifest.prove_leaves(leaves.limit(0), "doc_id").count() == 0


def test_changed_documents_fail_their_proof(spark, scratch_dir):
    rows = documents()
    # Repeated rows and rows without an id are leaves as well.
    spark.createDataFrame(rows + [rows[0], (None,) * 7, (None,) * 7], SCHEMA).write.parquet(f"{scratch_dir}/documents.parquet")
    got = merkle_manifest.document_manifest(spark, scratch_dir).collect()
    assert len(got) == len(rows) + 3 and len({row.root for row in got}) == 1
    for row in got:
        changed = row.doc_id is not None and zlib.crc32(str(row.doc_id).encode()) % 7 == 0 and row.doc_id < 1000
        assert row.verified == (not changed) == (row.folded_root == row.root)


def test_large_table_matches_one_tree(spark, sf001):
    rows = [tuple(row) for row in spark.read.parquet(f"{sf001}/documents.parquet")
            .select("doc_id", "text", "lang", "source", "n_chars").collect()]
    got = merkle_manifest.document_manifest(spark, sf001).select("doc_id", "leaf", "subroot", "root", "proof_sha256").collect()
    assert {row.doc_id: tuple(row)[1:] for row in got} == expected(rows, 2)
