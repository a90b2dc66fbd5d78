"""Linear regression from sums of products, which add up over months, partitions or deliveries.

One aggregation yields, per group of rows, the count, the sums of all columns
and of all their pairwise products.  Added up, they give the least-squares fit
of any union of groups, its regularized variants, and the error of any linear
model on any union of groups, all without another look at the rows.

Columns are first shifted and scaled by their overall means and deviations,
which keeps the products of very different columns accurate.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add

import numpy as np
from pyspark import keyword_only
from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class LinearFormula(Transformer, HasInputCols, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Adds ``outputCol`` = intercept + coefficients * ``inputCols``; NULL where an input is.  Saved with its pipeline."""

    coefficients = Param(Params._dummy(), "coefficients", "one per input column", TypeConverters.toListFloat)
    intercept = Param(Params._dummy(), "intercept", "constant term", TypeConverters.toFloat)

    @keyword_only
    def __init__(self, inputCols=None, outputCol="prediction", coefficients=None, intercept=0.0):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        terms = [F.col(c) * w for c, w in zip(self.getInputCols(), self.getOrDefault("coefficients"))]
        return dataset.withColumn(self.getOutputCol(), reduce(add, terms, F.lit(self.getOrDefault("intercept"))))


@dataclass(frozen=True)
class ProductSums:
    """Sums of products of (1, features, label), each shifted by ``means`` and divided by ``scales``."""

    features: tuple[str, ...]
    means: np.ndarray
    scales: np.ndarray
    sums: np.ndarray

    def __add__(self, other: ProductSums) -> ProductSums:
        return ProductSums(self.features, self.means, self.scales, self.sums + other.sums)

    @property
    def rows(self) -> int:
        return int(self.sums[0, 0])

    def fit(self, reg_param: float = 0.0, elastic_net: float = 0.0) -> np.ndarray:
        """Weights of (1, features) on the shifted scale.

        Penalties count as in MLlib's linear regression: on features of unit deviation, with ``reg_param`` divided by the
        label's deviation.
        """
        mean = self.sums[0, 1:] / self.rows
        spread = self.sums[1:, 1:] / self.rows - np.outer(mean, mean)
        deviation = np.sqrt(np.maximum(np.diag(spread), 0))
        varied = deviation > 1e-9
        unit = np.where(varied, deviation, 1.0)
        linked = spread / np.outer(unit, unit) * np.outer(varied, varied)
        between, with_label = linked[:-1, :-1], linked[:-1, -1]
        weights = np.zeros(len(with_label))
        if not reg_param or not varied[-1]:
            weights = np.linalg.lstsq(between, with_label, rcond=1e-12)[0]
        else:
            penalty = reg_param / (deviation[-1] * self.scales[-1])
            flat, square = penalty * elastic_net, penalty * (1 - elastic_net)
            for _ in range(10_000):  # coordinate descent
                before = weights.copy()
                for j in np.flatnonzero(varied[:-1]):
                    pull = with_label[j] - between[j] @ weights + between[j, j] * weights[j]
                    weights[j] = np.sign(pull) * max(abs(pull) - flat, 0) / (between[j, j] + square)
                if np.abs(weights - before).max() < 1e-12:
                    break
        weights = weights * unit[-1] / unit[:-1]
        return np.concatenate([[mean[-1] - weights @ mean[:-1]], weights])

    def rmse(self, weights: np.ndarray) -> float:
        """Root mean squared error of a fit (of sums with the same shifts) on these rows."""
        off = np.concatenate([-weights, [1.0]])
        return float(np.sqrt(max(off @ self.sums @ off, 0.0) / self.rows) * self.scales[-1])

    def formula(self, weights: np.ndarray, output: str = "prediction") -> LinearFormula:
        """The fit as a pipeline stage over the original columns."""
        slopes = weights[1:] * self.scales[-1] / self.scales[:-1]
        constant = self.means[-1] + weights[0] * self.scales[-1] - slopes @ self.means[:-1]
        return LinearFormula(inputCols=list(self.features), outputCol=output, coefficients=slopes.tolist(),
                             intercept=float(constant))


def product_sums(rows: DataFrame, features: Sequence[str], label: str, groups: Sequence[str]) -> dict[tuple, ProductSums]:
    """The sums of each group of ``rows``, which must not hold NULLs.  Reads the rows twice, however many groups there are.

    The groups' sums are collected, so there should be few groups, such as splits or months.
    """
    columns = [*features, label]
    overall = rows.agg(*[f(F.col(c).cast("double")) for f in (F.avg, F.stddev_pop) for c in columns]).first()
    if overall[0] is None:
        return {}
    means, scales = np.array(overall[:len(columns)]), np.array(overall[len(columns):])
    scales = np.where(scales > 0, scales, 1.0)
    shifted = rows.select(*groups, F.lit(1.0).alias("_x0"), *[
        ((F.col(c) - float(m)) / float(s)).alias(f"_x{k}") for k, (c, m, s) in enumerate(zip(columns, means, scales), 1)])
    pairs = [(i, j) for i in range(len(columns) + 1) for j in range(i + 1)]
    found = {}
    for row in shifted.groupBy(*groups).agg(*[F.sum(F.col(f"_x{i}") * F.col(f"_x{j}")) for i, j in pairs]).collect():
        sums = np.zeros((len(columns) + 1,) * 2)
        for (i, j), total in zip(pairs, row[len(groups):]):
            sums[i, j] = sums[j, i] = total
        found[tuple(row[:len(groups)])] = ProductSums(tuple(features), means, scales, sums)
    return found
