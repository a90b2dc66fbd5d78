"""Convolutional featurizer and user-model scoring over image tensors.

Both run NumPy on Arrow batches inside Spark tasks: Spark partitions the
images, each task handles its batches, and nothing is gathered on the driver.
Weights are small (tens of thousands of floats) and travel with the task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Images per NumPy step; bounds the memory of the sliding-window products.
CHUNK = 64


def _conv_relu_pool(x: np.ndarray, w: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Same-padded 5x5 convolution, ReLU, then 2x2 stride-2 max pooling.

    x: (B, H, W, C); w: (5, 5, C, F); b: (F,) -> (B, H/2, W/2, F).
    """
    k = w.shape[0]
    pad = k // 2
    padded = np.pad(x, ((0, 0), (pad, pad), (pad, pad), (0, 0)))
    # channels last, as in memory, so that the product copies runs of values instead of single ones
    windows = np.lib.stride_tricks.sliding_window_view(padded, (k, k), axis=(1, 2)).transpose(0, 1, 2, 4, 5, 3)
    out = np.tensordot(windows, w, axes=3)  # (B, H, W, k, k, C) and (k, k, C, F) -> (B, H, W, F)
    bsz, h, wd, f = out.shape
    # bias and ReLU keep the order of values, so they can follow the maximum, on a quarter of the values
    return np.maximum(out.reshape(bsz, h // 2, 2, wd // 2, 2, f).max(axis=(2, 4)) + b, 0.0)


def conv_forward(images: np.ndarray, weights: dict[str, np.ndarray]) -> np.ndarray:
    """Two conv/ReLU/pool rounds on (B, 28, 28, 1) inputs, flattened in y, x, filter order."""
    h1 = _conv_relu_pool(images, weights["w1"], weights["b1"])
    h2 = _conv_relu_pool(h1, weights["w2"], weights["b2"])
    return h2.reshape(h2.shape[0], -1)


def conv_features(df: DataFrame, pixels: str, weights: dict[str, np.ndarray], key: str = "record_id",
                  side: int = 28) -> DataFrame:
    """``key`` and ``features`` (array<float>) from an ``array<int>`` column of side x side pixel bytes.

    Pixels are scaled by 1/255 before the first round.
    """
    w = {k: np.asarray(v, dtype=np.float64) for k, v in weights.items()}
    n_out = (side // 4) * (side // 4) * w["w2"].shape[-1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # a result is four times as wide as its image, so results leave chunk by chunk
        for chunk in (batch.slice(i, CHUNK) for batch in batches for i in range(0, batch.num_rows, CHUNK)):
            n = chunk.num_rows
            pixels_in = chunk.column(1).flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            out = conv_forward((pixels_in / 255.0).reshape(n, side, side, 1), w).astype(np.float32)
            offsets = pa.array(np.arange(0, (n + 1) * n_out, n_out, dtype=np.int32))
            feats = pa.ListArray.from_arrays(offsets, pa.array(out.reshape(-1)))
            yield pa.RecordBatch.from_arrays([chunk.column(0), feats], names=[key, "features"])

    schema = T.StructType([df.schema[key], T.StructField("features", T.ArrayType(T.FloatType()))])
    return df.select(key, pixels).mapInArrow(run, schema)


def score_with_function(df: DataFrame, pixels: str, make_fn: Callable[[], Callable[[np.ndarray], np.ndarray]],
                        shape: tuple[int, ...] = (28, 28, 1), batch_size: int = 100) -> DataFrame:
    """Apply a user's batch model to fixed-shape tensors: ``logits`` (array<double>) per row.

    ``make_fn`` runs once per task and returns ``f``, which maps a
    (B, *shape) float array (pixels / 255) to (B, classes) logits.  Uses
    MLlib's ``predict_batch_udf``, which feeds Arrow batches of
    ``batch_size`` rows.
    """
    from pyspark.ml.functions import predict_batch_udf

    def make_predict():
        fn = make_fn()

        def predict(x: np.ndarray) -> np.ndarray:
            return np.asarray(fn(x.reshape((-1, *shape))), dtype=np.float64)
        return predict

    udf = predict_batch_udf(make_predict, return_type=T.ArrayType(T.DoubleType()), batch_size=batch_size,
                            input_tensor_shapes=[list(shape)])
    scaled = F.transform(F.col(pixels), lambda x: x.cast("double") / F.lit(255.0))
    return df.withColumn("logits", udf(scaled))
