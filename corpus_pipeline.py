"""A training corpus from raw documents, in five stages.

Each stage takes (spark, docs, data_dir), works on all documents that the one before it kept and
returns the columns of documents; the last returns token ids.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartscope.llm.byte_bpe import encode_documents
from chartscope.llm.corpus import read_table, stored, tokenizer_file
from chartscope.llm.exact_stream import deduplicate
from chartscope.llm.language_id import UNDETERMINED, identify_languages
from chartscope.llm.order_minhash import near_duplicate_classes
from chartscope.llm.source_mix import mix_sources


def _packed(docs: DataFrame, *more: Column | str) -> DataFrame:
    """Whole rows in one column, so that no name in them clashes with a stage's own columns."""
    return docs.select(F.struct(*docs.columns).alias("whole"), *more)


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str, languages: Collection[str] | None = None,
                         least_score: float = 0.0) -> DataFrame:
    """Drop documents without any text in a language, and name the language of unlabelled ones.

    With ``languages``, documents predicted to be in another one go too, and so do those whose
    prediction scores below ``least_score``.  Where no document is labelled there is no language
    to learn: any letter counts, and lang stays null.
    """
    found = identify_languages(_packed(docs, "text"), docs.select("doc_id", "text", "lang"),
                               tokenizer_file("piece_bpe_32k.model"))
    known = F.col("lang_pred") != UNDETERMINED
    chosen = known | F.rlike("whole.text", F.lit(r"\p{L}"))
    if languages is not None:
        chosen = F.col("lang_pred").isin(*languages)
    named = F.coalesce("whole.lang", F.when(known, F.col("lang_pred")))
    kept = F.when(chosen & (F.col("score") >= least_score), F.array(F.col("whole").withField("lang", named)))
    # One expression decides and names; a filter on the prediction would run the model twice.
    return found.select(F.explode_outer(kept).alias("whole")).where("whole is not null").select("whole.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    gone = deduplicate(docs).where("not kept").select("file", "row")
    located = _packed(docs, F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    return located.join(gone, ["file", "row"], "left_anti").select("whole.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each class of near-duplicate texts."""
    gone = near_duplicate_classes(docs).where("not kept").select("doc_id")
    return _packed(docs, F.col("doc_id").cast("long")).join(gone, "doc_id", "left_anti").select("whole.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out whole documents so that the sources reach their target weights.

    A document appears as often as its share of taken tokens says; a seeded draw decides on the
    fraction.
    """
    share = (mix_sources(docs).groupBy(F.col("doc_id").alias("of"))
             .agg((F.sum("taken") / F.nullif(F.sum("size"), F.lit(0))).alias("share")))
    draw = F.pmod(F.xxhash64(F.lit("mix"), "doc_id"), F.lit(1_000_000)) / 1e6
    copies = F.floor(F.coalesce("share", F.lit(0.0)) + draw).cast("int")
    return (_packed(docs, F.col("doc_id").cast("long")).join(share, F.col("doc_id").eqNullSafe(F.col("of")))
            .select("whole", F.explode(F.array_repeat(F.lit(0), copies))).select("whole.*"))


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document: doc_id, n_tokens, ids and a digest of the text they decode to."""
    encoded = encode_documents(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids",
                          F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("language", keep_known_languages),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_to_weights),
    ("token ids", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``; each result is stored and read again."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"stage-{name.replace(' ', '-')}")
    return docs
