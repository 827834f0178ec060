"""Corpus operators against plain-Python results on small rows, odd ones included.

All texts are made up for the tests.
"""

from __future__ import annotations

import base64
import hashlib
import random
import re
import time
import zlib
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from chartscope.llm import (byte_bpe, exact_stream, language_id, near_vectors, order_minhash, phrase_factors,
                            quality_crf, secret_forest, source_mix, token_files)
from chartscope.llm.components import connected_components
from chartscope.llm.corpus import tokenizer_file

SCHEMA = "doc_id long, text string, lang string, source string, size int, score string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n)]


def sample_rows() -> list[tuple]:
    rng = random.Random(3)
    rows = []
    for i in range(60):
        rows.append((i, " ".join(words(rng, rng.randint(1, 120))) + ".", "en", f"s{i % 4}", 1, "x"))
    base = words(rng, 200)
    near = base[:100] + ["changed"] + base[101:]
    rows += [(100, " ".join(base), "en", "s1", 1, "x"), (101, " ".join(near), "en", None, 1, "x"),
             (102, " ".join(base).upper(), "en", "s1", 1, "x"), (103, " ".join(base), None, "s2", None, None),
             (104, "intro words " + " ".join(base[50:90]), "en", "s0", 1, "x"),
             (105, "", "en", "s0", 1, "x"), (106, None, None, None, None, None), (107, " \n\t ", "en", "s3", 1, "x"),
             (108, "12 34 !!", "en", "s3", 1, "x"), (109, "long " * 30_000, "en", "s3", 1, "x"),
             (110, "\xa0wide　blank  two \r\n", "en", "s3", 1, "x")]
    return rows + [rows[5]]


@pytest.fixture(scope="module")
def docs(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("docs") / "documents.parquet")
    spark.createDataFrame(sample_rows(), SCHEMA).repartition(3).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("none") / "documents.parquet")
    spark.createDataFrame([], SCHEMA).write.parquet(path)
    return spark.read.parquet(path)


def test_byte_pairs_match_the_library(docs):
    import tiktoken

    path = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT.pattern, mergeable_ranks=ranks, special_tokens={})
    texts = {row[0]: row[1] or "" for row in sample_rows()}
    rows = byte_bpe.encode_documents(docs, path).collect()
    assert len(rows) == len(sample_rows())
    for row in rows:
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode_ordinary(texts[row.doc_id])
        assert bytes(row.decoded).decode() == texts[row.doc_id]


def test_very_long_piece_merges_as_in_the_matrix():
    with open(tokenizer_file("byte_bpe_multi_50k.tiktoken"), "rb") as lines:
        coder = byte_bpe.BytePairCoder(lines.read())
    piece = "".join(random.Random(1).choices(["the", "an", "e", "x"], k=300)).encode()
    assert coder._merge_long(piece) == coder.merge([piece])[0]


def test_token_files_round_trip(docs, empty, scratch_dir):
    from tokenizers import Tokenizer

    path = tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    manifest = token_files.write_token_files(docs, f"{scratch_dir}/ids", path, end_id=2)
    got = token_files.read_token_files(manifest, f"{scratch_dir}/ids").orderBy("start").collect()
    start = 0
    for row, (doc_id, text) in zip(got, sorted((r[0], r[1] or "") for r in sample_rows()), strict=True):
        ids = [*library.encode(text, add_special_tokens=False).ids, 2]
        assert (row.doc_id, row.start, row.n_tokens) == (doc_id, start, len(ids))
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    none = token_files.write_token_files(empty, f"{scratch_dir}/none", path, end_id=2)
    assert token_files.read_token_files(none, f"{scratch_dir}/none").count() == 0


def test_exact_copies(docs, empty):
    groups: dict[str, list[int]] = {}
    for row in sample_rows():
        key = re.sub("[A-Z]", lambda m: m[0].lower(), row[1] or "")
        groups.setdefault(hashlib.sha256(key.encode()).hexdigest(), []).append(row[0])
    rows = exact_stream.deduplicate(docs).collect()
    assert len(rows) == len(sample_rows()) and sum(row.kept for row in rows) == len(groups)
    for row in rows:
        ids = groups[row.digest.hex()]
        assert (row.keep_id, row.group_size) == (max(ids), len(ids))
    assert exact_stream.deduplicate(empty).count() == 0


def test_near_copies(docs, empty):
    classes = {row.doc_id: row.class_id for row in order_minhash.near_duplicate_classes(docs).collect()}
    assert classes[101] == classes[103] == classes[100] == 100
    assert all(classes[i] == i for i in (*range(60), 102, 104, 105, 106, 107, 108))
    assert order_minhash.near_duplicate_classes(empty).count() == 0


def test_near_copies_among_pages_of_one_template(spark):
    rng = random.Random(8)
    template, rows = words(rng, 854), []
    for pair in range(60):
        common = [f"c{pair}x{k}" for k in range(50)]
        rows += [(2 * pair + i, " ".join(template + common + [f"p{pair}i{i}x{k}" for k in range(100)])) for i in (0, 1)]
    found = order_minhash.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {row.doc_id: row.class_id for row in found} == {i: i - i % 2 for i in range(120)}


def test_alignment_respects_order():
    a = np.arange(100, dtype=np.uint64)
    assert order_minhash.alignment_similarity(a, a, 0.8) == 1
    assert order_minhash.alignment_similarity(a, np.roll(a, 50), 0.8) < 0.8
    assert order_minhash.alignment_similarity(a, np.delete(a, [3, 50]), 0.8) == pytest.approx(0.98)


def test_repeated_phrases_match_brute_force(docs, empty):
    texts = [(row[0], WORD.findall(row[1] or "")) for row in sample_rows()]
    first: dict[tuple, int] = {}
    for doc_id, w in sorted(texts):
        for k in range(len(w) - 12):
            first.setdefault(tuple(w[k:k + 13]), doc_id)
    expected = []
    for doc_id, w in texts:
        gone = [False] * len(w)
        for k in range(len(w) - 12):
            if first[tuple(w[k:k + 13])] < doc_id:
                gone[k:k + 13] = [True] * 13
        expected.append((doc_id, len(w), sum(gone), " ".join(x for x, g in zip(w, gone) if not g)))
    got = phrase_factors.duplicate_factors(docs, bundle_docs=20).drop("factors").collect()
    assert sorted(map(tuple, got)) == sorted(expected)
    assert phrase_factors.duplicate_factors(empty).count() == 0


def test_rows_without_id_spread_over_bundles(spark):
    rows = spark.range(200).select(F.lit(int(phrase_factors.LAST)).alias("doc_id"), F.col("id").cast("string").alias("text"))
    assert phrase_factors.with_bundle(rows, 10).select("bundle").distinct().count() == 10


def test_vectors_match_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = rng.standard_normal((300, 16))
    vectors[100:160] = vectors[0] + 0.15 * rng.standard_normal((60, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] + [1.0] * 15), (904, []), (905, [1.0, 2.0])]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = {row.vec_id: row for row in near_vectors.link_vectors(df, bucket=40).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    links = (unit @ unit.T >= 0.95).sum(1) - 1
    assert len(got) == len(rows + odd) and all(got[i].n_links == 0 and got[i].kept for i, _ in odd)
    found = np.array([got[i].n_links for i in range(300)])
    assert (found <= links).all() and found.sum() >= 0.99 * links.sum()
    none = near_vectors.link_vectors(df.limit(0))
    assert none.count() == 0


def test_components_of_a_chain(spark):
    links = spark.range(100).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    assert {(row.label) for row in connected_components(links).collect()} == {0}


def test_mix_reaches_its_targets(docs, empty):
    rows = source_mix.mix_sources(docs, block_size=4).toPandas()
    assert len(rows) == len(sample_rows()) and (rows["taken"] <= 2 * rows["size"]).all()
    for _, source in rows.groupby("source", dropna=False):
        assert source["source_size"].iloc[0] == source["size"].sum()
        assert abs(source["taken"].sum() - source["target"].iloc[0]) <= 10
    assert source_mix.mix_sources(empty).count() == 0


def test_small_source_reaches_its_target_among_many_shards(spark):
    rows = [(i, "one two three four five six seven", "small") for i in range(100)]
    rows += [(i, "word " * 400, "large") for i in range(100, 600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = source_mix.mix_sources(docs, weights=[1, 1], shard_size=1000).toPandas()
    for _, source in mixed.groupby("source"):
        assert abs(source["taken"].sum() - source["target"].iloc[0]) <= 64


def test_quotas_are_the_highest_quotients(spark):
    rng = random.Random(2)
    rows = [(shard, f"s{i}", rng.uniform(0.1, 30), 40) for shard in range(5) for i in range(12)]
    got = source_mix.block_quotas(spark.createDataFrame(rows, "shard long, source string, votes double, blocks long"))
    seats = {(row.shard, row.source): row.quota for row in got.collect()}
    for shard in range(5):
        votes = {source: v for s, source, v, _ in rows if s == shard}
        granted = dict.fromkeys(votes, 0)
        for _ in range(round(sum(votes.values()))):
            granted[max(votes, key=lambda s: Fraction(votes[s]) / (2 * granted[s] + 1))] += 1
        assert granted == {source: seats[shard, source] for source in votes}


def test_language_and_quality_on_held_out_rows(spark, sf001):
    found = language_id.predicted_languages(spark, sf001).where("held_out")
    truth = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    assert found.join(truth, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    labels = spark.read.parquet(f"{sf001}/labels.parquet").select("doc_id", "quality")
    scored = quality_crf.document_quality(spark, sf001).where("held_out").join(labels, "doc_id")
    assert scored.agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0] > 0.9


def test_long_pieces_count_in_segmentations():
    assert max(map(len, language_id.vocabulary(tokenizer_file("piece_bpe_32k.model")))) > 8
    lattice = language_id.PieceLattice(["a", "international"])
    codes, sizes = language_id._codes(["international"])
    assert lattice.edges(codes, sizes)[12, 0, 12] == 1


def test_language_and_quality_of_odd_rows(docs, empty):
    model = tokenizer_file("piece_bpe_32k.model")
    found = {row.doc_id: row for row in language_id.identify_languages(docs, docs, model).collect()}
    assert all(found[i].lang_pred == "und" for i in (105, 106, 107, 108)) and found[109].lang_pred == "en"
    assert language_id.identify_languages(docs, empty, model).where("lang_pred != 'und'").count() == 0
    field = quality_crf.fit_line_field(docs, docs.limit(0).select("doc_id", F.col("size").alias("quality")))
    scores = quality_crf.score_quality(docs, field).toPandas()["score"]
    assert len(scores) == len(sample_rows()) and scores.between(0, 1).all()


def test_every_long_word_is_a_candidate(spark):
    # Invented keys and passwords.
    keys = [f"{k:02d}" + "k3Y" * 8 for k in range(9)]
    texts = [(1, "\n".join(keys)), (2, f"https://api.example.com/login {keys[0]}"), (3, f"see {'x' * 50} {keys[1]}"),
             (4, 'password: "hunter2"'), (5, f"FIRST_SETTING={keys[2]}\nSECOND_LONG_SETTING={keys[3]}"), (6, None)]
    docs = spark.createDataFrame([(*row, "a") for row in texts], "doc_id long, text string, source string")
    rows = secret_forest.findings(docs, "source").collect()
    found = {i: [row.candidate for row in rows if row.doc_id == i] for i, _ in texts}
    assert found == {1: keys, 2: ["//api.example.com/login", keys[0]], 3: ["x" * 50, keys[1]], 4: ["hunter2"],
                     5: [keys[2], "SECOND_LONG_SETTING", keys[3]], 6: []}
    assert [(row.before, row.link) for row in rows if row.doc_id == 4] == [("password", ': "')]


def test_forest_separates_secrets(spark):
    rng = random.Random(4)
    texts = []
    for i in range(300):
        # Invented credentials and harmless long words.
        value = "".join(rng.choices("0123456789abcdef", k=40)) if i % 2 else "".join(words(rng, 5))
        texts.append((i, f'some text {"token =" if i % 2 else "about"} "{value}" and more', "src/a.py"))
    docs = spark.createDataFrame(texts + [(999, None, None)], "doc_id long, text string, source string")
    found = secret_forest.findings(docs, "source").withColumn("secret", (F.col("doc_id") % 2).cast("int"))
    judged = secret_forest.scan_secrets(docs, found.where("doc_id < 150")).where("doc_id >= 150").toPandas()
    assert ((judged["doc_id"] % 2 == 1) == judged["secret"]).mean() > 0.98


def test_words_around_line_breaks_are_encoded_as_in_the_library():
    from tokenizers import Tokenizer

    path = tokenizer_file("byte_bpe_50k.json")
    library, rng = Tokenizer.from_file(path), random.Random(7)
    library.encode_special_tokens = True
    texts = ["".join(rng.choices(["The", "ü", "1,", "\n", "\n", " ", " ", "\n\n", "\t", "'s", "a", "\r\n", "\xa0"], k=rng.randint(1, 25)))
             for _ in range(5000)]
    ids = token_files.LibraryEncoder(path).ids(texts)
    assert [np.frombuffer(x, "<u2").tolist() for x in ids] == [x.ids for x in library.encode_batch(texts, add_special_tokens=False)]


def test_quality_learns_from_long_documents(spark):
    # Made-up documents of more lines than a run has.
    good, bad = "\n".join(["a line of plain words"] * 300), "\n".join(["### 123 $$$ !!!"] * 300)
    docs = spark.createDataFrame([(i, good if i % 2 else bad) for i in range(20)], "doc_id long, text string")
    field = quality_crf.fit_line_field(docs, docs.selectExpr("doc_id", "cast(doc_id % 2 as int) quality"))
    assert field.scores([good])[0] > 0.9 and field.scores([bad])[0] < 0.1


def test_very_long_candidate_is_judged_quickly(spark):
    found = spark.createDataFrame([("", "", "aB3" * 350_000, "", "src")], "before string, link string, candidate string, after string, path string")
    features = secret_forest.with_features(found, ["the"], ["load", "user"])
    features.where(F.length("candidate") < 5).collect()
    start = time.monotonic()
    assert features.select(*secret_forest.FEATURES).first()["length"] == 1_050_000
    assert time.monotonic() - start < 10


def test_only_repeated_digests_are_compared(spark):
    docs = spark.createDataFrame([("a",), ("A",), ("b",)], "text string")
    digests = docs.select(F.unhex(F.sha2(exact_stream.normalised(F.col("text")), 256)).alias("digest"))
    assert exact_stream.differing_contents(docs, digests).count() == 0


def test_pipeline_keeps_one_of_each(spark, docs, empty, scratch_dir):
    import corpus_pipeline

    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    ids = {row.doc_id for row in corpus_pipeline.run(spark, scratch_dir).collect()}
    assert not ids & {105, 106, 107, 108}  # nothing in a language
    assert len(ids & {100, 101, 103}) <= 1  # copies of each other
    empty.write.parquet(f"{scratch_dir}/none/documents.parquet")
    assert corpus_pipeline.run(spark, f"{scratch_dir}/none").count() == 0


def test_pipeline_keeps_texts_of_an_unlabelled_corpus(spark, docs):
    import corpus_pipeline

    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    kept = {row.doc_id for row in corpus_pipeline.keep_known_languages(spark, unlabelled, "").collect()}
    assert kept == {row[0] for row in sample_rows()} - {105, 106, 107, 108}


def test_pipeline_names_and_chooses_languages(spark, sf001):
    import corpus_pipeline

    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    hidden = docs.withColumn("lang", F.when(F.col("doc_id") % 10 > 0, F.col("lang")))
    truth = docs.select("doc_id", F.col("lang").alias("truth"))
    named = corpus_pipeline.keep_known_languages(spark, hidden, sf001).join(truth, "doc_id").where("doc_id % 10 = 0")
    assert named.agg(F.avg((F.col("lang") == F.col("truth")).cast("int"))).first()[0] > 0.95
    german = corpus_pipeline.keep_known_languages(spark, docs, sf001, languages=["de"]).toPandas()["lang"]
    assert (german == "de").mean() > 0.95 and len(german) > 0.9 * docs.where("lang = 'de'").count()
