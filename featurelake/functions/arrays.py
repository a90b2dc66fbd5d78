"""Array and tensor functions: pixels, reshapes, one-hot labels, softmax.

Everything except byte unpacking is a built-in higher-order array
expression.  Unpacking ``binary`` into unsigned values has no built-in: the
SQL route (``hex`` then per-byte substrings) costs a string operation per
byte, so :func:`unsigned_bytes` is an Arrow UDF that views a batch's
bytes with NumPy.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


@F.arrow_udf(T.ArrayType(T.IntegerType()))
def _unsigned_bytes(values: pa.Array) -> pa.Array:
    # all values' bytes lie in one buffer, so a batch is converted at once instead of value by value
    values = pa.concat_arrays([values.cast(pa.binary())])
    ends = np.frombuffer(values.buffers()[1], np.int32)[values.offset:values.offset + len(values) + 1]
    data = values.buffers()[2]
    flat = np.frombuffer(data, np.uint8)[ends[0]:ends[-1]] if data else np.empty(0, np.uint8)
    return pa.ListArray.from_arrays(pa.array(ends - ends[0]), pa.array(flat.astype(np.int32)), mask=values.is_null())


def unsigned_bytes(c) -> Column:
    """``binary`` to ``array<int>``: each byte as an unsigned value 0-255, in byte order."""
    return _unsigned_bytes(_col(c))


def scale_pixels(c, scale: float = 1.0 / 255.0) -> Column:
    """Multiply each value by ``scale`` in float32 (``float(x) * float(scale)``)."""
    factor = F.lit(scale).cast("float")
    return F.transform(_col(c), lambda x: x.cast("float") * factor)


def reshape_rows(c, rows: int, cols: int) -> Column:
    """Row-major reshape of a flat array into ``rows`` lists of ``cols`` values."""
    flat = _col(c)
    return F.transform(F.sequence(F.lit(0), F.lit(rows - 1)), lambda r: F.slice(flat, r * cols + 1, cols))


def one_hot(label, depth: int) -> Column:
    """Indicator array of ``depth`` ints with 1 at ``label``; all zeros outside 0..depth-1; NULL for NULL."""
    lab = _col(label)
    return F.when(lab.isNotNull(), F.transform(F.sequence(F.lit(0), F.lit(depth - 1)), lambda i: (i == lab).cast("int")))


def softmax(c) -> Column:
    """``exp(z - max) / sum(exp(z - max))``: probabilities that never overflow."""
    z = _col(c)
    m = F.array_max(z)
    e = F.transform(z, lambda x: F.exp(x - m))
    total = F.aggregate(e, F.lit(0.0), lambda acc, x: acc + x)
    return F.transform(e, lambda x: x / total)


def top_class(c) -> Column:
    """0-based index of the largest value; the first wins a tie."""
    z = _col(c)
    return (F.array_position(z, F.array_max(z)) - 1).cast("int")


def log_sum_exp(c) -> Column:
    """``log(sum(exp(z)))`` computed as ``max + log(sum(exp(z - max)))``."""
    z = _col(c)
    m = F.array_max(z)
    return m + F.log(F.aggregate(F.transform(z, lambda x: F.exp(x - m)), F.lit(0.0), lambda acc, x: acc + x))


def softmax_cross_entropy(logits, label) -> Column:
    """``logsumexp(z) - z[label]`` for a 0-based class label."""
    slot = _col(label).cast("int") + 1
    # as an element, the logits are computed once instead of again for every class
    return F.transform(F.array(_col(logits)), lambda z: log_sum_exp(z) - F.element_at(z, slot))[0]
