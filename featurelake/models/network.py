"""Training a network with one hidden layer on byte vectors, by mini-batches in every partition.

MLlib's own solvers look at all rows before each step, so a wide network needs
very many passes over a large table.  Here each task takes a step after every
small batch of its rows, and after each pass the weights of all tasks are
averaged (local SGD; Zinkevich et al., 2010).  Spark adds the weights up piece
by piece, so the driver only gets the averages.  The result is an MLlib model.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import MultilayerPerceptronClassificationModel, MultilayerPerceptronClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurelake.session import stage

BATCH_ROWS = 64
MOMENTUM = 0.9
PIECES = 16
#: A task with fewer rows would take too few steps between two averages.
LEAST_PART_ROWS = 1000
#: Passes without progress after which training ends; a single one may be chance.
PATIENCE = 2
#: The error hardly falls during the first steps, so training never ends before a task has taken this many.
LEAST_STEPS = 500


def _layers(weights: np.ndarray, inputs: int, hidden: int, classes: int) -> list[np.ndarray]:
    """Views of the flat weights, in MLlib's order: both weights and offsets of the hidden layer, then of the last one."""
    ends = np.cumsum([inputs * hidden, hidden, hidden * classes])
    first, first_offset, last, last_offset = np.split(weights, ends)
    return [first.reshape(inputs, hidden), first_offset, last.reshape(hidden, classes), last_offset]


def _first_weights(inputs: int, hidden: int, classes: int, seed: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    weights = np.zeros((inputs + 1) * hidden + (hidden + 1) * classes, np.float32)
    first, _, last, _ = _layers(weights, inputs, hidden, classes)
    for layer in (first, last):
        limit = np.sqrt(6 / sum(layer.shape))
        layer[:] = rng.uniform(-limit, limit, layer.shape)
    return weights


def _step(layers: list[np.ndarray], slopes: list[np.ndarray], x: np.ndarray, label: np.ndarray) -> float:
    """Put the slopes of the batch's mean cross-entropy into ``slopes``; returns the sum of its cross-entropies."""
    first, first_offset, last, last_offset = layers
    inner = 1 / (1 + np.exp(-(x @ first + first_offset)))
    scores = inner @ last + last_offset
    error = np.exp(scores - scores.max(axis=1, keepdims=True))
    error /= error.sum(axis=1, keepdims=True)
    own = np.arange(len(x)), label
    loss = -np.log(np.maximum(error[own], 1e-30)).sum()
    error[own] -= 1
    error /= len(x)
    below = (error @ last.T) * inner * (1 - inner)
    np.matmul(x.T, below, out=slopes[0])
    slopes[1][:] = below.sum(axis=0)
    np.matmul(inner.T, error, out=slopes[2])
    slopes[3][:] = error.sum(axis=0)
    return float(loss)


def _pass(weights: np.ndarray, shape: tuple[int, int, int], step_size: float, seed: int):
    """A task's pass over its rows (bytes, label): its weights afterwards, in pieces, each times its number of rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, slope, speed = weights.copy(), np.empty_like(weights), np.zeros_like(weights)
        layers, slopes = _layers(own, *shape), _layers(slope, *shape)
        rng, rows, loss = np.random.default_rng(seed), 0, 0.0
        for batch in batches:
            x = np.frombuffer(b"".join(batch.column(0).to_pylist()), np.uint8).reshape(-1, shape[0])
            label = batch.column(1).to_numpy()
            order = rng.permutation(len(x))
            for start in range(0, len(x), BATCH_ROWS):
                at = order[start:start + BATCH_ROWS]
                loss += _step(layers, slopes, x[at].astype(np.float32) / np.float32(255), label[at])
                speed *= MOMENTUM
                slope *= step_size * (1 - MOMENTUM)
                speed += slope
                own -= speed
            rows += len(x)
        if rows:
            pieces = [(piece.astype(np.float64) * rows).tobytes() for piece in np.array_split(own, PIECES)]
            yield pa.RecordBatch.from_pydict({"piece": list(range(PIECES)), "rows": [rows] * PIECES,
                                              "loss": [loss] * PIECES, "total": pieces})
    return run


def _averaged(pieces: pa.Table) -> pa.Table:
    rows = sum(pieces["rows"].to_pylist())
    mean = sum(np.frombuffer(t.as_py()) for t in pieces["total"]) / rows
    return pa.table({"piece": pieces["piece"][:1], "most_rows": [max(pieces["rows"].to_pylist())],
                     "loss": [sum(pieces["loss"].to_pylist()) / rows],
                     "mean": [mean.astype(np.float32).tobytes()]})


def spread_examples(train: DataFrame, data: str, label: str) -> DataFrame:
    """``data`` (binary) and ``label`` (integer) of all rows, written out in even parts, at most one for each core."""
    parts = max(1, min(train.sparkSession.sparkContext.defaultParallelism, train.count() // LEAST_PART_ROWS))
    return stage(train.select(F.col(data).alias("data"), F.col(label).cast("long").alias("label"))
                 .repartition(parts), "network-examples")


def fit_network(examples: DataFrame, inputs: int, hidden: int, classes: int, passes: int, step_size: float,
                tol: float = 0.005, seed: int = 42, features: str = "features_vec") -> MultilayerPerceptronClassificationModel:
    """A network with ``hidden`` sigmoid units and a softmax output, trained on ``examples`` (see ``spread_examples``).

    Every example is a string of ``inputs`` bytes, which count as numbers from 0 to 1.  Each pass goes over all
    examples, with a smaller ``step_size`` from pass to pass.  Training ends after ``passes``, or once ``PATIENCE``
    passes in a row haven't lowered the mean cross-entropy by ``tol``: the larger the
    table, the fewer passes it takes.  The model scores vectors of numbers from 0 to 1.
    """
    shape = (inputs, hidden, classes)
    weights, least, idle = _first_weights(*shape, seed), np.inf, 0
    for k in range(passes):
        trained = examples.mapInArrow(_pass(weights, shape, step_size * (1 - k / passes), seed + k),
                                      "piece long, rows long, loss double, total binary")
        means = trained.groupBy("piece").applyInArrow(
            _averaged, "piece long, most_rows long, loss double, mean binary").collect()
        if not means:
            raise ValueError("no examples to train on")
        weights = np.concatenate([np.frombuffer(m["mean"], np.float32) for m in sorted(means, key=lambda m: m["piece"])])
        loss = means[0]["loss"]
        idle = 0 if loss <= least - tol else idle + 1
        if idle >= PATIENCE and (k + 1) * means[0]["most_rows"] >= LEAST_STEPS * BATCH_ROWS:
            break
        least = min(least, loss)
    # without iterations MLlib keeps the weights it is given, so one row is enough to make its model
    one = examples.sparkSession.createDataFrame([(Vectors.dense(np.zeros(inputs)), 0.0)], [features, "target"])
    return MultilayerPerceptronClassifier(featuresCol=features, labelCol="target", layers=list(shape), maxIter=0,
                                          initialWeights=Vectors.dense(weights.astype(np.float64))).fit(one)
