"""The pipeline's stages keep every column's values, whatever it is called, and bear odd and empty tables."""

import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shelfwise.llm import mixing, sharding
from tests.llm.rows import documents, passage

TAKEN = ("digest", "top", "kept", "keep_id", "group_size", "chance", "whole", "cut", "closing", "size", "target", "draw",
         "copies", "score", "lang_pred", "rejected", "cell", "bits", "bytes", "hash")
FILTERS = [(name, stage) for name, stage in corpus_pipeline.STAGES if name != "packing"]


def values(row) -> tuple:
    return tuple(str(row[c]) for c in ("doc_id", "text", *TAKEN, "attributes"))


def clashing(docs):
    marks = [F.concat(F.lit(f"{name} "), F.coalesce("doc_id", F.lit(-1))).alias(name) for name in TAKEN]
    return docs.drop("size").select("*", *marks, F.create_map(F.lit("id"), F.col("doc_id")).alias("attributes"))


@pytest.mark.parametrize("name, stage", FILTERS)
def test_columns_keep_their_values(spark, name, stage):
    docs = clashing(documents(spark))
    kept = stage(spark, docs, "")
    assert kept.columns == docs.columns
    given, found = (Counter(map(values, x.collect())) for x in (docs, kept))
    assert found and set(found) <= set(given)
    # Only the mix repeats rows.
    assert name == "source mix" or not found - given


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_empty_tables(spark, name, stage):
    assert stage(spark, documents(spark, 0), "").collect() == []


def test_operators_keep_columns_that_they_do_not_add(spark):
    docs = clashing(documents(spark))
    for found, added in ((mixing.mixed(docs), {"size", "target", "copies"}), (sharding.assign(docs), {"bytes"})):
        rest = [c for c in docs.columns if c not in added]
        assert Counter(str(row) for row in found.select(rest).collect()) == Counter(str(row) for row in docs.select(rest).collect())


def test_the_pipeline_packs_what_its_stages_keep(spark, tmp_path):
    texts = [passage(i, 30 + i) for i in range(60)]
    near = texts[59].split()
    near[15] = "changed"
    texts += [texts[1], " ".join(near), None, "", "123 !"]
    rows = [(i, text, "en", f"s{i % 2}", 1) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    os.makedirs(tmp_path, exist_ok=True)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    pieces, sequences = corpus_pipeline.run(spark, str(tmp_path)).collect(), defaultdict(int)
    for piece in pieces:
        sequences[piece.sequence_id] += piece.length
    packed = {piece.doc_id for piece in pieces}
    # Of two copies and of two near copies at most one is left; texts without letters are gone.
    assert len(packed & {1, 60}) <= 1 and len(packed & {59, 61}) <= 1 and not packed & {62, 63, 64}
    assert len(packed) > 50 and max(sequences.values()) <= 2048
