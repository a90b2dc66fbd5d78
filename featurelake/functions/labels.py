"""Label and prediction column functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def binarize_label(label: str | Column, positive, dtype: str = "double") -> Column:
    """One-versus-rest target: 1 when the label equals ``positive``, else 0 (NULL stays NULL)."""
    c = F.col(label) if isinstance(label, str) else label
    return (c == F.lit(positive)).cast(dtype)


def ceil_predictions(prediction: str | Column) -> Column:
    """Regression output rounded up to a whole number (as double)."""
    c = F.col(prediction) if isinstance(prediction, str) else prediction
    return F.ceil(c).cast("double")
