"""Wrap NumPy kernels that operate on blocks of series as Arrow UDFs."""

import sys
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Large enough to amortise a Python-level loop over time, small enough to bound task memory.
SERIES_PER_BLOCK = 256

Kernel = Callable[..., Mapping[str, np.ndarray]]


def series_udf(
    kernel: Kernel, schema: str, block: int = SERIES_PER_BLOCK
) -> Callable[..., Column]:
    """Build an Arrow UDF that applies ``kernel`` to blocks of rows, returning a ``schema`` struct.

    Numeric columns are passed as vectors. Array columns are passed as (time, series) matrices,
    aligned at the end, with NaN for missing values; NaNs are dropped from returned matrices.
    Results are yielded every ``block`` rows, so a worker never buffers a whole batch of output.
    """

    def apply_kernel(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for start in range(0, len(columns[0]), block):
                fields = kernel(
                    *(_to_numpy(column.slice(start, block)) for column in columns)
                )
                arrays = [_to_arrow(values) for values in fields.values()]
                yield pa.StructArray.from_arrays(arrays, names=list(fields))

    _register_pickle_by_value()
    # Mark as nondeterministic so the optimizer does not copy the call into filters and fit twice.
    return F.arrow_udf(apply_kernel, schema).asNondeterministic()


def _register_pickle_by_value() -> None:
    """Pickle this package's modules by value so that executors do not need it installed."""
    for name, module in list(sys.modules.items()):
        if name.startswith(f"{__package__}."):
            cloudpickle.register_pickle_by_value(module)


def _to_numpy(column: pa.Array) -> np.ndarray:
    if not pa.types.is_list(column.type):
        return column.to_numpy(zero_copy_only=False)
    lengths = column.value_lengths().to_numpy()
    matrix = np.full((len(column), lengths.max()), np.nan)
    has_value = np.arange(lengths.max(), 0, -1) <= lengths[:, None]
    matrix[has_value] = column.flatten().to_numpy(zero_copy_only=False)
    return np.ascontiguousarray(matrix.T)


def _to_arrow(values: np.ndarray) -> pa.Array:
    if values.ndim == 1:
        return pa.array(values)
    has_value = ~np.isnan(values.T)
    offsets = np.concatenate([[0], has_value.sum(axis=1).cumsum()]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values.T[has_value])
