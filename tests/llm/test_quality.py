"""Quality ranking by held-out accuracy, against a plain count of misordered pairs, and on odd rows."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.llm import quality
from tests.llm.rows import documents, passage


def test_held_out_documents_are_told_apart(spark, sf001):
    marks = spark.read.parquet(os.path.join(sf001, "labels.parquet"))
    found = quality.document_quality(spark, sf001).where("held_out").join(marks, "doc_id").toPandas()
    assert len(found) > 50 and set(found.quality) == {0, 1}
    good, bad = (found.score[found.quality == mark].to_numpy() for mark in (1, 0))
    assert (good[:, None] > bad).mean() > 0.98
    assert (found.predicted == found.quality).mean() > 0.95


def test_held_out_marks_do_not_change_the_scores(spark, tiny, tmp_path):
    docs, marks = (spark.read.parquet(os.path.join(tiny, f"{x}.parquet")) for x in ("documents", "labels"))
    turned = F.when(quality.held_out(), 1 - F.col("quality")).otherwise(F.col("quality"))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    marks.withColumn("quality", turned).write.parquet(f"{tmp_path}/labels.parquet")
    one, other = (quality.document_quality(spark, x).orderBy("doc_id").collect() for x in (tiny, str(tmp_path)))
    assert one == other


def test_ranking_learns_an_order_and_cuts_at_the_share_of_bad_texts():
    generator = np.random.default_rng(2)
    rows = generator.normal(size=(3000, 4))
    good = rows[:, 0] - 0.5 * rows[:, 2] > 0.4
    model = quality.fit(rows, good)
    scores = model.scores(rows)
    assert (scores[good][:, None] > scores[~good][:400]).mean() > 0.99
    assert (scores < quality.GOOD).sum() == (~good).sum()
    assert scores.min() >= 0 and scores.max() <= 1


def test_too_much_and_too_little_can_both_be_bad():
    rows = np.random.default_rng(2).normal(size=(3000, 2))
    good = np.abs(rows[:, 1]) < 1
    assert ((quality.fit(rows, good).scores(rows) >= quality.GOOD) == good).mean() > 0.97


def test_all_marked_documents_are_learned(spark):
    # Made up: marks that no feature tells apart, one in eight bad, and more documents than are fitted together.
    docs = spark.createDataFrame([(i, passage(i, 20 + i % 50)) for i in range(800)], "doc_id long, text string")
    marks = docs.selectExpr("doc_id", "if(doc_id % 8 = 3, 0, 1) quality")
    model = quality.train(docs, marks, quality.Ranking(rows_per_mark=60, steps=50, pairs=64))
    assert quality.rate(docs, model).where("predicted = 0").count() == 100


@pytest.mark.parametrize("marks", ["select 0 doc_id, 1 quality", "select 0 doc_id, 1 quality union all select 3, 0 union all select null, null"])
def test_odd_rows(spark, marks):
    model = quality.train(documents(spark), spark.sql(marks))
    assert quality.rate(documents(spark, 0), model).collect() == []
    found = quality.rate(documents(spark).selectExpr("*", "'x' score", "map(1, 2) mark"), model).collect()
    assert len(found) == documents(spark).count()
    assert all(0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in found)
    assert (model is None) == all(row.score == 0.5 for row in found)
