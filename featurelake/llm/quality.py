"""Text quality by naive-Bayes support vectors.

Features are indicators of byte n-grams (whether a text holds the n-gram at
all) and of two signs of repetition.  Each indicator is scaled by the log of
how much likelier good texts hold it than poor ones (the naive Bayes part); a
linear model with squared hinge loss is then fitted to the scaled indicators
by dual coordinate descent.  Its margins are turned into probabilities by a
logistic curve fitted to rows the model hasn't seen.

Only training is bounded: it uses at most ``MAX_TRAIN_ROWS`` labelled
documents, the ones with the least hashes.  Scoring reads every whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurelake.llm.words import mix64, shingle_hashes, utf8, word_hashes, word_spans

BUCKETS = 1 << 17
MAX_TRAIN_ROWS = 10_000
PENALTY = 1.0
PASSES = 15
THRESHOLD = 0.3

# the last buckets are kept for signs that bytes alone don't show
_HASHED = BUCKETS - 3
_BIAS, _SAME_WORDS, _SAME_PASSAGE = range(_HASHED, BUCKETS)


def indicators(text: str | None, present: np.ndarray) -> np.ndarray:
    """The sorted buckets of a whole text's features.  ``present``: scratch space, all false, left as it was."""
    data = utf8(text)
    grams = data.astype(np.uint64)
    for size in (1, 2, 3):
        if len(data) >= size:
            tail = grams[:len(data) - size + 1].copy()
            for k in range(1, size):
                tail = (tail << np.uint64(8)) | grams[k:len(data) - size + 1 + k]
            present[(mix64(tail + np.uint64(size << 32)) % np.uint64(_HASHED)).astype(np.int64)] = True
    present[_BIAS] = True
    words = word_hashes(data, *word_spans(data))
    if len(words) > 2:
        same = words[1:] == words[:-1]
        present[_SAME_WORDS] = bool((same[1:] & same[:-1]).any())
        passages = shingle_hashes(words)
        present[_SAME_PASSAGE] = len(np.unique(passages)) < len(passages)
    found = np.flatnonzero(present)
    present[found] = False
    return found


@dataclass
class QualityModel:
    """``weights`` per bucket (naive Bayes scale times hinge weight) and the logistic curve of the margin."""

    weights: np.ndarray
    slope: float
    offset: float

    def score(self, buckets: np.ndarray) -> float:
        margin = self.weights[buckets].sum() / np.sqrt(len(buckets))
        return float(1 / (1 + np.exp(-np.clip(self.slope * margin + self.offset, -30, 30))))


def log_count_ratios(rows: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """Per bucket, the log ratio of its smoothed share among good and among poor rows."""
    counts = np.ones((2, BUCKETS))
    for row, label in zip(rows, good):
        counts[int(label), row] += 1
    shares = counts / counts.sum(axis=1, keepdims=True)
    ratios = np.log(shares[1] / shares[0])
    ratios[_BIAS] = 1.0
    return ratios


def dual_coordinate_descent(rows: list[np.ndarray], good: np.ndarray, scale: np.ndarray, penalty: float = PENALTY,
                            passes: int = PASSES) -> np.ndarray:
    """Weights that minimise |w|^2 / 2 + penalty * squared hinge losses, one dual variable at a time."""
    weights, duals = np.zeros(BUCKETS), np.zeros(len(rows))
    signs = np.where(good, 1.0, -1.0)
    values = [scale[row] / np.sqrt(len(row)) for row in rows]
    ridge = 1 / (2 * penalty)
    norms = np.array([v @ v for v in values]) + ridge
    order = np.random.default_rng(0)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            slope = signs[i] * (weights[rows[i]] @ values[i]) - 1 + ridge * duals[i]
            new = max(duals[i] - slope / norms[i], 0.0)
            if new != duals[i]:
                weights[rows[i]] += (new - duals[i]) * signs[i] * values[i]
                duals[i] = new
    return weights


def logistic_curve(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of P(good) by margin, by Newton steps with a weak pull towards slope 1."""
    x, y, at = np.column_stack([margins, np.ones(len(margins))]), good.astype(float), np.array([1.0, 0.0])
    pull = np.diag([1e-2, 1e-2])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        gradient = x.T @ (p - y) + pull @ (at - [1.0, 0.0])
        at = at - np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + pull, gradient)
    return float(max(at[0], 0.0)), float(at[1])


def fit(rows: list[np.ndarray], good: np.ndarray) -> QualityModel:
    """Fit to four fifths of the rows and calibrate on the rest; with a class missing, score all rows by its share."""
    held = np.arange(len(rows)) % 5 == 4
    if any(len(np.unique(good[part])) < 2 for part in (held, ~held)):
        share = (good.sum() + 1) / (len(good) + 2)
        return QualityModel(np.zeros(BUCKETS), 0.0, float(np.log(share / (1 - share))))
    used = np.flatnonzero(~held)
    scale = log_count_ratios([rows[i] for i in used], good[used])
    weights = scale * dual_coordinate_descent([rows[i] for i in used], good[used], scale)
    model = QualityModel(weights, 1.0, 0.0)
    margins = np.array([weights[rows[i]].sum() / np.sqrt(len(rows[i])) for i in np.flatnonzero(held)])
    model.slope, model.offset = logistic_curve(margins, good[held])
    return model


def train_quality_model(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAIN_ROWS) -> QualityModel:
    """Fit a model to the texts of ``docs`` (doc_id, text) that ``labels`` (doc_id, quality 0 or 1) covers.

    Rows without a label, id or text aren't used.  A document labelled or delivered twice counts once.
    """
    chosen = (labels.filter("doc_id is not null and quality is not null")
              .groupBy(F.col("doc_id").alias("labelled_id")).agg(F.max("quality").alias("quality"))
              .orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(max_rows))
    texts = (docs.select("doc_id", "text").filter("text is not null")
             .join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled_id")))  # at most max_rows rows

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        present = np.zeros(BUCKETS, dtype=bool)
        for batch in batches:
            found = [indicators(text.as_py(), present).astype("<i4").tobytes() for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary()), batch.column(2)],
                                             ["doc_id", "buckets", "quality"])

    def fit_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = {}
        for batch in batches:
            rows |= {i: (b, q) for i, b, q in zip(*(c.to_pylist() for c in batch.columns))}
        order = sorted(rows, key=lambda i: (i * 0x9E3779B97F4A7C15 % 2**64, i))
        model = fit([np.frombuffer(rows[i][0], dtype="<i4") for i in order], np.array([rows[i][1] == 1 for i in order]))
        yield pa.RecordBatch.from_pydict({"weights": [model.weights.astype("<f4").tobytes()], "slope": [model.slope],
                                          "offset": [model.offset]})

    # one task fits the model: its input is bounded by max_rows times the number of buckets
    model = (texts.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.col("quality").cast("int"))
             .mapInArrow(features, "doc_id long, buckets binary, quality int").repartition(1)
             .mapInArrow(fit_all, "weights binary, slope double, offset double").first())
    return QualityModel(np.frombuffer(model["weights"], dtype="<f4").astype(float), model["slope"], model["offset"])


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with the probability (0 to 1) that each text is good; NULL is scored as an empty text.

    An existing column ``score_col`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.weights, model.slope, model.offset))

    @F.pandas_udf("double")
    def score(texts):
        model, present = QualityModel(*shared.value), np.zeros(BUCKETS, dtype=bool)
        return texts.map(lambda text: model.score(indicators(text, present)))

    return docs.withColumn(score_col, score(F.col(text_col)))
