"""A toxicity score for whole texts that does not turn on which group of people a text names.

The model is a logistic regression on the beginnings of a text's words, so it
also knows inflected forms.  Besides the labelled texts it is fitted on copies
of them in which the name of a group is swapped for another; a change of score
between the two is penalised.  Neutral mentions of a group that happens to be
named in many toxic texts are then not taken for toxic themselves.

Beginnings are counted and chosen in Spark tasks.  The driver gets only the
chosen ones of at most ``2 * per_class`` labelled texts, and every task gets
the fitted weights, at most ``max_features`` numbers.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.batches import text_slices

# Names of groups; a term is swapped for the next one of its row. Each row ends in a neutral word.
IDENTITY_TERMS = (
    ("women", "men", "people"),
    ("woman", "man", "person"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists", "people"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist", "local"),
    ("gay", "lesbian", "bisexual", "transgender", "straight", "local"),
    ("black", "white", "asian", "latino", "african", "european", "local"),
    ("immigrants", "refugees", "foreigners", "natives", "people"),
    ("disabled", "deaf", "blind", "elderly", "young", "local"),
)
_LENGTHS = (4, 6, 8)
_WORD = np.zeros(256, bool)
_WORD[128:] = True
_WORD[[*range(ord("a"), ord("z") + 1), *range(ord("0"), ord("9") + 1)]] = True


def word_beginnings(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """(text's place in the list, beginning) of every word; a beginning is up to 8 bytes as a number."""
    raw = [(t or "").lower().encode("utf-8", "replace") for t in texts]
    data = np.frombuffer(b" ".join(raw) + b" " * 9, np.uint8)
    inside = _WORD[data]
    first = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
    if inside[0]:
        first = np.concatenate(([0], first))
    letters = np.zeros(len(first), np.uint64)
    going = np.ones(len(first), bool)
    cut = []
    for i in range(max(_LENGTHS)):
        going = going & inside[first + i]
        letters |= np.where(going, data[first + i], 0).astype(np.uint64) << np.uint64(8 * i)
        if i + 1 in _LENGTHS:
            cut.append(letters.copy())
    ends = np.cumsum([len(r) + 1 for r in raw])
    return np.tile(np.searchsorted(ends, first, "right"), len(_LENGTHS)), np.concatenate(cut)


def swap_identity_terms(text: str, terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS) -> str:
    """The text with each group name changed to the next one of its row."""
    following = {t: row[(i + 1) % len(row)] for row in reversed(terms) for i, t in enumerate(row[:-1])}
    return re.sub(r"[A-Za-z]+", lambda m: following.get(m[0].lower(), m[0]), text)


@dataclass(frozen=True)
class ToxicityModel:
    features: np.ndarray  # sorted beginnings
    weights: np.ndarray
    bias: float

    def present(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """(text's place, feature's place), each pair once."""
        if not len(self.features):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        text, found = word_beginnings(texts)
        at = np.minimum(np.searchsorted(self.features, found), len(self.features) - 1)
        hit = self.features[at] == found
        return np.divmod(np.unique(text[hit] * len(self.features) + at[hit]), len(self.features))

    def score(self, texts: list[str | None]) -> np.ndarray:
        text, feature = self.present(texts)
        total = self.bias + np.bincount(text, self.weights[feature], minlength=len(texts))
        return 1 / (1 + np.exp(-np.clip(total, -500, 500)))


def labelled_sample(docs: DataFrame, labels: DataFrame, per_class: int) -> DataFrame:
    """(text, toxic, share) of at most ``per_class`` labelled documents of each class, picked by a hash of the id.

    share is the number of labelled documents that a picked one stands for.
    """
    known = labels.select(F.col("doc_id").alias("labelled"), F.col("toxic").cast("int").alias("toxic"))
    known = known.where("toxic IN (0, 1) AND labelled IS NOT NULL")
    counts = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    picked = None
    for toxic in (0, 1):
        part = known.where(F.col("toxic") == toxic).orderBy(F.xxhash64("labelled"), "labelled").limit(per_class)
        part = part.withColumn("share", F.lit(max(1.0, counts.get(toxic, 0) / per_class)))
        picked = part if picked is None else picked.unionByName(part)
    # At most 2 * per_class rows are broadcast, whatever the size of either table.
    return docs.select("doc_id", "text").join(F.broadcast(picked), F.col("doc_id") == F.col("labelled")).select("text", "toxic", "share")


def choose_features(sample: DataFrame, max_features: int, min_texts: int = 4) -> np.ndarray:
    """The beginnings whose share of toxic texts differs most from that of the others, in standard errors."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for toxic, texts in text_slices(batches):
            text, found = word_beginnings(texts)
            pairs = np.unique(np.rec.fromarrays([found, text]))
            keys, which = np.unique(pairs["f0"], return_inverse=True)
            of_toxic = np.array(toxic)[pairs["f1"]]
            sums = [np.bincount(which, of_toxic == c, minlength=len(keys)).astype(np.int64) for c in (0, 1)]
            yield pa.RecordBatch.from_arrays([pa.array(keys.astype(np.int64)), *map(pa.array, sums)], names=["feature", "clean", "toxic"])

    totals = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    clean, toxic = (F.lit(float(totals.get(c, 0) + 1)) for c in (0, 1))
    counted = sample.select("toxic", "text").mapInArrow(count, "feature bigint, clean bigint, toxic bigint")
    summed = counted.groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    p, q = (F.col("toxic") + 0.5) / toxic, (F.col("clean") + 0.5) / clean
    strength = F.abs(p - q) / F.sqrt(p * F.abs(1 - p) / toxic + q * F.abs(1 - q) / clean + F.lit(1e-12))
    best = summed.where(F.col("clean") + F.col("toxic") >= min_texts).orderBy(strength.desc(), "feature").limit(max_features)
    return np.sort(np.array([r["feature"] for r in best.select("feature").collect()], np.int64).astype(np.uint64))


def fit_weights(rows: np.ndarray, swapped: np.ndarray, toxic: np.ndarray, share: np.ndarray, fairness: float, ridge: float) -> np.ndarray:
    """Newton's method on the weighted log loss plus ``fairness`` times the squared score changes; the bias comes last."""
    x = np.hstack([rows, np.ones((len(rows), 1), np.float32)])
    change = (rows - swapped)[(rows != swapped).any(axis=1)]
    penalty = np.diag(np.append(np.full(rows.shape[1], ridge), 1e-6))
    penalty[:-1, :-1] += fairness * change.T @ change
    w = np.zeros(x.shape[1])
    for _ in range(25):
        # Single precision throughout, so that no second copy of the matrix is made.
        p = 1 / (1 + np.exp(-np.clip(x @ w.astype(np.float32), -30, 30)))
        gradient = x.T @ (share * (p - toxic)).astype(np.float32) + penalty @ w
        step = np.linalg.solve((x * (share * p * (1 - p))[:, None].astype(np.float32)).T @ x + penalty, gradient)
        w = w - step * min(1.0, 5 / max(1e-9, np.abs(step).max()))
        if np.abs(step).max() < 1e-4:
            break
    return w


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    per_class: int = 5000,
    max_features: int = 1000,
    fairness: float = 10.0,
    ridge: float = 0.2,
    terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS,
) -> ToxicityModel:
    """Fits a model to ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic 0 or 1).

    At most ``per_class`` labelled texts of each class are used.  Rows with a
    null label or id are ignored.  Without any labels every text scores one half.
    """
    sample = labelled_sample(docs, labels, per_class).checkpoint()
    features = choose_features(sample, max_features)
    if not len(features):
        return ToxicityModel(features, np.zeros(0), 0.0)
    chosen = ToxicityModel(features, np.zeros(len(features)), 0.0)

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for (toxic, share), text in zip(
                zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True), batch.column(0), strict=True
            ):
                text = text.as_py() or ""
                place, feature = chosen.present([text, swap_identity_terms(text, terms)])
                sides = [feature[place == i].astype(np.int32).tobytes() for i in (0, 1)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([toxic], pa.int32()), pa.array([share], pa.float64()), *(pa.array([s], pa.binary()) for s in sides)],
                    names=["toxic", "share", "own", "swapped"],
                )

    texts = sample.select("text", "toxic", "share").mapInArrow(reduce, "toxic int, share double, own binary, swapped binary").collect()
    matrix = np.zeros((2, len(texts), len(features)), np.float32)
    for i, row in enumerate(texts):
        matrix[0, i, np.frombuffer(row["own"], np.int32)] = 1
        matrix[1, i, np.frombuffer(row["swapped"], np.int32)] = 1
    toxic, share = (np.array([r[c] for r in texts], float) for c in ("toxic", "share"))
    weights = fit_weights(matrix[0], matrix[1], toxic, share, fairness, ridge)
    return ToxicityModel(features, weights[:-1], float(weights[-1]))


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, score) of every whole text, from 0 to 1; a null text counts as empty."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in text_slices(batches):
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(model.score(texts))], names=["doc_id", "score"])

    return docs.select(F.col(id_col).cast("bigint"), F.col(text_col)).mapInArrow(score, "doc_id bigint, score double")


def drop_toxic(docs: DataFrame, model: ToxicityModel, limit: float = 0.5, text_col: str = "text") -> DataFrame:
    """``docs`` without the texts that score ``limit`` or more; columns and other rows stay as they are."""
    at = docs.columns.index(text_col)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = 0
            for _, texts in text_slices([pa.RecordBatch.from_arrays([pa.nulls(batch.num_rows), batch.column(at)], names=["id", "text"])]):
                yield batch.slice(rows, len(texts)).filter(pa.array(model.score(texts) < limit))
                rows += len(texts)

    return docs.mapInArrow(keep, docs.schema)
