"""Score texts for quality by pairwise ranking.

A Bradley-Terry model gives every text a strength, a weighted sum of its
features, such that of two texts the one with the larger strength is the likelier
to be preferred. The weights are learned in numpy from pairs of a text marked as
good and one marked as bad, by logistic loss on the difference of their
features. Every marked text is learned from: Spark deals them into groups, fits
each and takes the mean of the weights. The strengths are then cut at a quantile:
as many of the learned texts fall below it as are marked bad.

The features describe how a text is written, not what it says: kinds of
characters, words and lines, and how much repeats. They are worked out where the
texts are, so no text is shuffled; Spark's driver gets the weights of each group.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.common import read_documents, stored, text_or_empty

# Texts scored at least this high count as good.
GOOD = 0.3

# Letters by case, digits, white space, line ends, and punctuation by its use; all else is letters of other scripts.
_KINDS = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\n\r", ".", ",", "!?", ";:'\"()-")
_KIND_OF = np.array(
    [next((k for k, of in enumerate(_KINDS) if chr(b) in of), len(_KINDS) + (b >= 128)) for b in range(256)], dtype=np.uint8
)
_COUNTED = len(_KINDS) + 2


@dataclass(frozen=True)
class Ranking:
    """``rows_per_mark`` is how many documents of either mark are fitted together, at most and in the mean."""

    rows_per_mark: int = 5000
    steps: int = 400
    pairs: int = 2048
    rate: float = 0.2
    shrink: float = 1e-3
    seed: int = 3


def features(text: str) -> list[float]:
    """How the whole text is written; all zeros but for the first if it is empty."""
    data = text.encode("utf-8", "replace")
    words, lines = text.split(), text.split("\n")
    size, count = max(len(data), 1), max(len(words), 1)
    kinds = np.bincount(_KIND_OF[np.frombuffer(data, dtype=np.uint8)], minlength=_COUNTED) / size
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    return [
        float(not words),
        # Roots, since a few signs of disorder already tell.
        *np.sqrt(kinds).tolist(),
        np.log1p(len(words)),
        float(lengths.mean()) if words else 0.0,
        float(lengths.std()) if words else 0.0,
        np.log1p(len(set(words))) / np.log1p(count),
        (sum(map(eq, words, words[1:])) / count) ** 0.5,
        sum(map(str.isupper, words)) / count,
        sum(map(str.isalpha, words)) / count,
        sum(map(len, set(lines))) / max(len(text) - len(lines) + 1, 1),
        np.log1p(len(words) / len(lines)),
        len(zlib.compress(data, 1)) / (size + 20) if words else 0.0,
    ]


@dataclass
class QualityModel:
    """Strengths are weighted features, counted from the strength at the cut."""

    middle: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    cut: float = 0.0

    def scaled(self, rows: np.ndarray) -> np.ndarray:
        scaled = np.clip((rows - self.middle) / self.spread, -8, 8)
        # Both too much and too little can be bad.
        return np.hstack([scaled, scaled**2])

    def strengths(self, rows: np.ndarray) -> np.ndarray:
        return self.scaled(rows) @ self.weights

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """0 to 1, and ``GOOD`` at the cut."""
        above = np.clip(self.strengths(rows) - self.cut, -500, 500)
        return 1 / (1 + (1 - GOOD) / GOOD * np.exp(-above))


def _dealt(generator: np.random.Generator, rows: np.ndarray, ranking: Ranking) -> np.ndarray:
    """For each step, as many of ``rows`` as it has pairs; all rows come equally often."""
    count = ranking.steps * ranking.pairs
    turns = np.tile(rows, (-(-count // len(rows)), 1))
    return generator.permuted(turns, axis=1).ravel()[:count].reshape(ranking.steps, ranking.pairs)


def fit(
    rows: np.ndarray, good: np.ndarray, ranking: Ranking = Ranking(), scale: tuple[np.ndarray, np.ndarray] | None = None
) -> QualityModel | None:
    """Learn from feature ``rows`` and which of them are ``good``; None unless there are both kinds.

    ``scale`` is the features' middle and spread, by default those of ``rows``.
    """
    better, worse = np.flatnonzero(good), np.flatnonzero(~good)
    if not len(better) or not len(worse):
        return None
    middle, spread = scale or (rows.mean(axis=0), rows.std(axis=0) + 1e-3)
    model = QualityModel(middle, spread, np.zeros(2 * rows.shape[1]))
    scaled = model.scaled(rows)
    generator, seen = np.random.default_rng(ranking.seed), np.full(len(model.weights), 1e-8)
    for high, low in zip(_dealt(generator, better, ranking), _dealt(generator, worse, ranking), strict=True):
        gap = scaled[high] - scaled[low]
        doubt = 1 / (1 + np.exp(np.clip(gap @ model.weights, -500, 500)))
        slope = ranking.shrink * model.weights - doubt @ gap / ranking.pairs
        seen += slope * slope
        model.weights -= ranking.rate * slope / np.sqrt(seen)
    ordered = np.sort(model.strengths(rows))
    model.cut = float(ordered[len(worse) - 1 : len(worse) + 1].mean())
    return model


def _features_of(text: str) -> Column:
    @F.pandas_udf("array<double>")
    def described(texts: pd.Series) -> pd.Series:
        return texts.map(features)

    return described(text_or_empty(text))


def _scale(learned: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Middle and spread of each feature over all rows, rounded since sums vary with the rows' order."""
    size = range(len(features("")))
    found = learned.agg(*[F.round(of(F.col("row")[i]), 9) for of in (F.avg, F.stddev_pop) for i in size]).first()
    return np.array(found[: len(size)]), np.array(found[len(size) :]) + 1e-3


def _in_groups(learned: DataFrame, counts: dict[int, int], ranking: Ranking) -> DataFrame:
    """``learned`` with a ``group``. Each has about ``rows_per_mark`` documents of either mark; of
    the rarer mark, documents are in several groups, so that none is without it."""
    groups = -(-max(counts.values()) // ranking.rows_per_mark)
    copies = {mark: -(-groups * min(n, ranking.rows_per_mark) // n) for mark, n in counts.items()}
    first = F.pmod(F.xxhash64(F.lit(ranking.seed), "doc_id"), F.lit(groups))
    turns = F.sequence(F.lit(0), F.when(F.col("mark") == 1, copies[1]).otherwise(copies[0]) - 1)
    return learned.withColumn("turn", F.explode(turns)).withColumn("group", (first + F.col("turn")) % groups).drop("turn")


def _cut(learned: DataFrame, model: QualityModel, below: int, count: int) -> float:
    """The strength that ``below`` of the ``count`` learned rows do not reach.

    Rough quantiles leave a few rows around it, among which it is found exactly.
    """

    @F.pandas_udf("double")
    def strength(rows: pd.Series) -> pd.Series:
        return pd.Series(model.strengths(np.stack(rows)) if len(rows) else [], index=rows.index, dtype=float)

    strengths, slack = stored(learned.select(strength("row").alias("strength")), "quality"), 1e-3
    around = [max(below / count - 2 * slack, 0.0), min((below + 1) / count + 2 * slack, 1.0)]
    low, high = strengths.approxQuantile("strength", around, slack)
    lower = strengths.where(F.col("strength") < low).count()
    near = strengths.where(F.col("strength").between(low, high)).groupBy("strength").count().orderBy("strength").collect()
    reached = lower + np.cumsum([x["count"] for x in near])
    return float(np.mean([near[np.searchsorted(reached, rank)]["strength"] for rank in (below, below + 1)]))


def train(docs: DataFrame, marks: DataFrame, ranking: Ranking = Ranking()) -> QualityModel | None:
    """Fit on all documents that ``marks`` gives a ``quality`` of 0 or 1."""
    marks = marks.select("doc_id", F.col("quality").cast("int").alias("mark")).where("doc_id is not null and mark in (0, 1)")
    # Features are small, so they are joined instead of the texts.
    described = docs.select("doc_id", _features_of("text").alias("row"))
    learned = stored(described.join(marks.distinct(), "doc_id"), "quality")
    counts = {row["mark"]: row["count"] for row in learned.groupBy("mark").count().collect()}
    if len(counts) < 2:
        return None
    scale = _scale(learned)

    def fitted(group: pd.DataFrame) -> pd.DataFrame:
        group = group.assign(row=group["row"].map(tuple)).sort_values(["doc_id", "mark", "row"])
        model = fit(np.array(group["row"].tolist()), group["mark"].to_numpy() == 1, ranking, scale)
        return pd.DataFrame({"group": group["group"].iloc[:1], "weights": [model and model.weights.tolist()]})

    groups = _in_groups(learned, counts, ranking).groupBy("group").applyInPandas(fitted, "group long, weights array<double>")
    weights = [x["weights"] for x in groups.orderBy("group").collect() if x["weights"]]
    if not weights:
        return None
    model = QualityModel(*scale, np.mean(weights, axis=0))
    model.cut = _cut(learned, model, counts[0], sum(counts.values()))
    return model


def rate(docs: DataFrame, model: QualityModel | None, *kept: Column) -> DataFrame:
    """``doc_id`` and the columns ``kept`` with ``score`` and ``predicted`` (1: good), a row per row of ``docs``.

    Only the text is read; a null one counts as empty. Without a model, for
    want of marks of both kinds, every text scores 0.5.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = shared.value
        for texts in batches:
            if model is None or not len(texts):
                yield pd.Series(0.5, index=texts.index)
            else:
                yield pd.Series(model.scores(np.array([features(text) for text in texts])), index=texts.index)

    rated = docs.select("doc_id", *kept, scored(text_or_empty()).alias("score"))
    return rated.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))


def held_out() -> Column:
    """A fifth of the documents, by their id, whose marks no model may learn from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all documents of ``folder``, learned from its ``labels`` without the held-out fifth."""
    docs, marks = read_documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet")
    return rate(docs, train(docs, marks.where(~held_out())), held_out().alias("held_out"))
