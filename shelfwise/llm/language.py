"""Language identification by averaged hashed subword embeddings.

A text is the average of its hashed letter n-grams' embeddings, followed by a
linear softmax, trained by stochastic gradient descent in numpy. Embeddings and
output weights are multiplied into one table once trained, so a prediction is a
sum of table rows over the whole text. Scores are calibrated on texts set aside.

A text is rejected if its n-grams are too unfamiliar: the mean logarithm of
their shares in all learned languages together. Unlike the score this stays high
for texts that mix learned languages, and tells other languages even from one
learned language. Its limit is set on texts set aside, mixed ones among them.

The model is fitted on a bounded sample of labelled rows (see ``Training``).
Prediction reads texts only, row by row, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.common import aside, read_documents

UNDETERMINED = "und"
BUCKET_BITS = 15
GRAMS = (1, 2, 3, 4)
# ASCII letters stay, other ASCII counts as a gap; bytes of other scripts stay.
_LETTERS = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256))


@dataclass(frozen=True)
class Training:
    """``rows_per_language`` bounds the sample of distinct texts of each label, in the mean.
    ``reject_share`` is the share of the calibration texts that may be rejected.
    ``new_grams`` is the share of n-grams expected to be new in a learned language.
    """

    rows_per_language: int = 800
    dimensions: int = 16
    epochs: int = 12
    batch: int = 64
    rate: float = 0.3
    reject_share: float = 0.0005
    new_grams: float = 0.01
    seed: int = 5


def features(text: str) -> np.ndarray:
    """The hashed n-grams of the whole text, with a gap at either end."""
    letters = np.frombuffer(f" {text.lower()} ".encode("utf-8", "replace").translate(_LETTERS), dtype=np.uint8)
    letters = letters[np.append(True, (letters[1:] != 32) | (letters[:-1] != 32))].astype(np.uint32)
    found, rolled = [], np.zeros(len(letters), dtype=np.uint32)
    for n in range(1, min(max(GRAMS), len(letters)) + 1):
        rolled = rolled[: len(letters) - n + 1] * np.uint32(0x01000193) + letters[n - 1 :] + np.uint32(n)
        if n in GRAMS:
            found.append(((rolled * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS)).astype(np.uint16))
    return np.concatenate(found)


def _averages(rows: list[np.ndarray]) -> np.ndarray:
    """Each row's n-grams as shares of a vector over the buckets."""
    out = np.zeros((len(rows), 1 << BUCKET_BITS), dtype=np.float32)
    for at, row in enumerate(rows):
        out[at] = np.bincount(row, minlength=1 << BUCKET_BITS) / len(row)
    return out


def _softmax(logits: np.ndarray) -> np.ndarray:
    shifted = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return shifted / shifted.sum(axis=-1, keepdims=True)


class LanguageModel:
    """A fitted model: per n-gram bucket one table row of language scores and, last, familiarity."""

    def __init__(self, languages: list[str], table: np.ndarray, sharpness: float = 1.0, limit: float = -np.inf):
        self.languages, self.table, self.sharpness, self.limit = languages, table, sharpness, limit

    def logits(self, row: np.ndarray) -> np.ndarray:
        return self.table[row].mean(axis=0, dtype=np.float64)

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """The language, its calibrated probability and whether to reject it; 'und' without a letter."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, bool(self.languages)
        *logits, familiarity = self.logits(features(text))
        chances = _softmax(self.sharpness * np.array(logits))
        best = int(chances.argmax())
        return self.languages[best], float(chances[best]), bool(familiarity < self.limit)


def _side_by_side(texts: list[str]) -> list[np.ndarray]:
    """The n-grams of each text, as parts of one array: so large a block goes back to the system after use."""
    most = sum(len(GRAMS) * (len(text.lower().encode("utf-8", "replace")) + 2) for text in texts)
    room, rows, used = np.empty(most, dtype=np.uint16), [], 0
    for text in texts:
        found = features(text)
        rows.append(room[used : used + len(found)])
        rows[-1][:] = found
        used += len(found)
    return rows


def _with_excerpts(texts: list[str], labels: np.ndarray, generator) -> tuple[list[np.ndarray], np.ndarray]:
    """Whole texts and one short excerpt of each, as n-grams, so that short texts count too."""
    excerpts = []
    for text in texts:
        length = int(generator.integers(15, 200))
        start = int(generator.integers(0, max(1, len(text) - length)))
        excerpts.append(text[start : start + length])
    return _side_by_side(texts + excerpts), np.concatenate([labels, labels])


def fit(texts: list[str], labels: list[str], training: Training = Training()) -> LanguageModel:
    """Train on four fifths of the texts and calibrate on the rest.

    Without labelled texts the model answers 'und' throughout.
    """
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([], np.zeros((1 << BUCKET_BITS, 1), dtype=np.float32))
    generator = np.random.default_rng(training.seed)
    order = generator.permutation(len(texts))
    aside = order[: len(texts) // 5]
    target = np.array([languages.index(x) for x in labels])
    taught = order[len(aside) :]
    rows, truth = _with_excerpts([texts[i] for i in taught], target[taught], generator)
    embeddings = generator.normal(0, 0.1, (1 << BUCKET_BITS, training.dimensions)).astype(np.float32)
    weights = generator.normal(0, 0.1, (training.dimensions, len(languages))).astype(np.float32)
    # Steps shrink with the squares seen so far, so that rare n-grams learn as fast as frequent ones.
    seen_embeddings, seen_weights = np.full_like(embeddings, 1e-8), np.full_like(weights, 1e-8)
    for _ in range(training.epochs):
        shuffled = generator.permutation(len(rows))
        for start in range(0, len(rows), training.batch):
            chosen = shuffled[start : start + training.batch]
            shares = _averages([rows[i] for i in chosen])
            hidden = shares @ embeddings
            error = _softmax(hidden @ weights)
            error[np.arange(len(chosen)), truth[chosen]] -= 1
            for values, seen, slope in (
                (embeddings, seen_embeddings, shares.T @ (error @ weights.T)),
                (weights, seen_weights, hidden.T @ error),
            ):
                seen += slope * slope
                values -= training.rate * slope / np.sqrt(seen)
    familiarity = _familiarity(rows[: len(taught)], target[taught], training)
    model = LanguageModel(languages, np.column_stack([embeddings @ weights, familiarity]).astype(np.float32))
    if len(aside):
        kept = [texts[i] for i in aside]
        _calibrate(model, kept, target[aside], training, generator)
        _set_limit(model, kept, target[aside], training, generator)
    return model


def _familiarity(rows: list[np.ndarray], truth: np.ndarray, training: Training) -> np.ndarray:
    """The logarithm of each n-gram's share in the texts, every language counting alike."""
    texts, shares = np.bincount(truth), np.zeros(1 << BUCKET_BITS)
    for row, language in zip(rows, truth, strict=True):
        shares += np.bincount(row, minlength=1 << BUCKET_BITS) / (len(row) * texts[language])
    shares /= np.count_nonzero(texts)
    return np.log((1 - training.new_grams) * shares + training.new_grams / (1 << BUCKET_BITS))


def _calibrate(model: LanguageModel, texts: list[str], truth: np.ndarray, training: Training, generator) -> None:
    """Set the sharpness that makes scores likeliest."""
    rows, both = _with_excerpts(texts, truth, generator)
    logits = np.array([model.logits(row)[:-1] for row in rows])

    def loss(sharpness: float) -> float:
        return -np.log(_softmax(sharpness * logits)[np.arange(len(both)), both] + 1e-12).mean()

    model.sharpness = min(np.geomspace(0.05, 20, 60), key=loss)


def _set_limit(model: LanguageModel, texts: list[str], truth: np.ndarray, training: Training, generator) -> None:
    """Set the rejection limit so that texts, excerpts and mixtures of two texts all but stay."""
    rows, _ = _with_excerpts(texts, truth, generator)
    others = [texts[i] for i in generator.permutation(len(texts))]
    rows += [features(f"{a[: len(b)]} {b[: len(a)]}") for a, b in zip(texts, others, strict=True)]
    known = np.sort([model.logits(row)[-1] for row in rows])
    model.limit = float(known[int(training.reject_share * len(known))])


def labelled_sample(docs: DataFrame, training: Training) -> pd.DataFrame:
    """About ``rows_per_language`` distinct texts of each language, chosen by a hash of the text."""
    docs = docs.where(F.col("lang").isNotNull() & (F.length("text") > 0)).select("text", "lang")
    texts = docs.groupBy("lang").agg(F.approx_count_distinct(F.xxhash64("text")).alias("texts"))
    chance = F.shiftrightunsigned(F.xxhash64(F.lit(training.seed), "text"), 11) / float(2**53)
    # One row per label; the model itself keeps thousands of numbers for each.
    chosen = docs.join(F.broadcast(texts), "lang").where(chance * F.col("texts") < training.rows_per_language)
    chosen = chosen.select("text", "lang").distinct()
    return chosen.toPandas().sort_values(["lang", "text"])


def train(docs: DataFrame, training: Training = Training()) -> LanguageModel:
    """Fit on labelled rows of ``docs``; null languages and empty texts teach nothing."""
    sample = labelled_sample(docs, training)
    return fit(sample["text"].tolist(), sample["lang"].tolist(), training)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``rejected``.

    Only the text is read. Texts that are null or have no letter are 'und' with
    score 0 and rejected, unless the model knows no language: then nothing is
    rejected. Input columns named like the added ones are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double, rejected boolean")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = shared.value
        for texts in batches:
            yield pd.DataFrame([model.predict(t) for t in texts], columns=["lang_pred", "score", "rejected"])

    docs = docs.drop("lang_pred", "score", "rejected")
    return docs.withColumn("_found", predict("text")).select(*docs.columns, "_found.*")


def held_out() -> Column:
    """A quarter of the documents, by their id, that no model may learn from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def language_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pipeline stage: documents whose language is recognised, with all their columns.

    Texts that are null or have no letter leave, unless no row names a language.
    """
    docs, original = aside(docs, "text", "lang")
    return identify(docs, train(docs)).where(~F.col("rejected")).select(*original)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language per document, learned without the held-out quarter."""
    docs = read_documents(spark, folder)
    found = identify(docs.select("doc_id", "text"), train(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected")
