"""Run a NumPy routine on many series at once, for the algorithms that iterate within a series.

Spark spreads the series over tasks; inside a task, series of equal length are stacked into a
matrix with one row per series. One Python call then serves a thousand series, where
``applyInPandas`` would make one call and one pandas frame for each.
"""

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import array, arrow_udf, nullif
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from packcast.runtime import session_settings

Kernel = Callable[..., np.ndarray | dict[str, np.ndarray]]

# Values per matrix. It bounds a routine's working memory whatever the Arrow batch size.
MAX_BLOCK_VALUES = 120_000

# Just under four blocks. A worker holds a batch and its results several times over.
MAX_BATCH_BYTES = 3_800_000
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_series_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Inside a block, send Python few series at a time, unless the session has its own limit."""
    return session_settings(
        spark,
        {_BATCH_BYTES_CONF: spark.conf.get(_BATCH_BYTES_CONF, str(MAX_BATCH_BYTES))},
    )


def apply_series_kernel(kernel: Kernel, returns: str, *series: Column) -> Column:
    """Apply ``kernel`` to array columns that are equally long within a row.

    The kernel gets one matrix per column, with NaN for null. It returns one result per row: a
    vector for a scalar type, a matrix for an array type, or a dict of those for a struct.
    NaN becomes null again, and a null or empty series gives null without reaching the kernel.

    Array functions that stand between two kernels must pass through ``Panel.evaluated``.
    """
    spark_type = DataType.fromDDL(returns)
    arrow_type = to_arrow_type(spark_type)

    def on_batch(*columns: pa.Array) -> pa.Array:
        lengths = np.min(
            [column.value_lengths().fill_null(0) for column in columns], axis=0
        )
        empty = np.flatnonzero(lengths == 0)
        order = [empty]
        results = [pa.nulls(len(empty), arrow_type)]
        for rows in _iter_equal_length_blocks(lengths):
            with np.errstate(all="ignore"):
                result = kernel(*(_to_matrix(column, rows) for column in columns))
            order.append(rows)
            results.append(to_arrow(result, arrow_type))
        order = np.concatenate(order)
        results = pa.concat_arrays(results)
        return (
            results if (np.diff(order) > 0).all() else results.take(np.argsort(order))
        )

    on_batch.__name__ = getattr(kernel, "func", kernel).__name__.strip("_")
    # Spark 4.1 cannot plan a Python call whose argument holds nested lambdas. Under ``nullif`` an
    # argument is computed in a step of its own, so array functions can feed a kernel.
    arguments = (nullif(column.cast("array<double>"), array()) for column in series)
    return arrow_udf(on_batch, spark_type)(*arguments)


def to_arrow(
    result: np.ndarray | dict[str, np.ndarray], arrow_type: pa.DataType
) -> pa.Array:
    """A kernel's result as an Arrow array of the given type."""
    if pa.types.is_struct(arrow_type):
        children = [to_arrow(result[field.name], field.type) for field in arrow_type]
        return pa.StructArray.from_arrays(children, fields=list(arrow_type))
    if pa.types.is_list(arrow_type):
        n_rows, width = result.shape
        offsets = np.arange(n_rows + 1, dtype=np.int32) * width
        values = to_arrow(result.ravel(), arrow_type.value_type)
        return pa.ListArray.from_arrays(offsets, values, type=arrow_type)
    return pa.array(result, from_pandas=True).cast(arrow_type)


def _iter_equal_length_blocks(lengths: np.ndarray) -> Iterator[np.ndarray]:
    for length in np.unique(lengths[lengths > 0]).tolist():
        rows = np.flatnonzero(lengths == length)
        yield from np.array_split(
            rows, min(len(rows), len(rows) * length // MAX_BLOCK_VALUES + 1)
        )


def _to_matrix(column: pa.Array, rows: np.ndarray) -> np.ndarray:
    return (
        column.take(rows)
        .flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(rows), -1)
    )
