"""DataFrame-backed tall matrices, and helpers for summing small matrices across partitions."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeflow.session import task_count

ORIGIN = "origin"
DESTINATION = "destination"
TIME = "time"

FACTOR_SCHEMA = "code bigint, loadings array<double>"
SUBTOTAL_SCHEMA = "subtotal binary"

_ROWS_PER_CHUNK = 512
_BYTES_PER_CHUNK = 8 << 20
_COLLECT_LIMIT_BYTES = 32 << 20
_FAN_IN = 16

Batches = Iterator[pa.RecordBatch]


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def to_numpy_matrix(list_array: pa.Array) -> np.ndarray:
    """Convert an Arrow list array to a matrix. Inverse of :func:`to_list_array`."""
    return (
        list_array.flatten()
        .to_numpy()
        .reshape(len(list_array), -1 if len(list_array) else 0)
    )


def split_batches(batches: Batches, max_rows: int = _ROWS_PER_CHUNK) -> Batches:
    """Split Arrow batches into chunks of a few megabytes, since intermediate results are many times larger."""
    for batch in batches:
        n_rows = min(
            max_rows, batch.num_rows * _BYTES_PER_CHUNK // max(batch.nbytes, 1) + 1
        )
        for start in range(0, batch.num_rows, n_rows):
            yield batch.slice(start, n_rows)


def sum_partition_matrices(matrices: Iterable[np.ndarray]) -> Batches:
    """Sum a partition's matrices into one ``SUBTOTAL_SCHEMA`` row. Yields nothing for an empty partition."""
    subtotal = sum(matrices)
    if isinstance(subtotal, np.ndarray):
        yield pa.record_batch({"subtotal": [subtotal.tobytes()]})


def _deserialize_subtotals(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    return (
        np.frombuffer(value.as_buffer())
        for batch in batches
        for value in batch["subtotal"]
    )


def tree_sum_subtotals(subtotals_df: DataFrame, shape: tuple[int, int]) -> np.ndarray:
    """Sum partition subtotals, tree-aggregating on the executors until they are small enough to collect."""
    n_partitions = task_count(subtotals_df.sparkSession)
    while (
        n_partitions > 1
        and n_partitions * shape[0] * shape[1] * 8 > _COLLECT_LIMIT_BYTES
    ):
        n_partitions = -(-n_partitions // _FAN_IN)
        subtotals_df = subtotals_df.repartition(n_partitions).mapInArrow(
            lambda batches: sum_partition_matrices(_deserialize_subtotals(batches)),
            SUBTOTAL_SCHEMA,
        )
    return sum(
        (
            subtotal.reshape(shape)
            for subtotal in _deserialize_subtotals(subtotals_df.toArrow().to_batches())
        ),
        np.zeros(shape),
    )


class Factor:
    """A ``size`` x ``rank`` matrix, stored in the ``rows`` DataFrame as ``code`` and ``loadings`` columns."""

    def __init__(self, rows: DataFrame, size: int, rank: int) -> None:
        self.rows = rows
        self.size = size
        self.rank = rank
        self._matrix: np.ndarray | None = None

    @classmethod
    def from_matrix(cls, spark: SparkSession, matrix: np.ndarray) -> "Factor":
        """Create a factor from a local NumPy matrix."""
        df = spark.createDataFrame(
            pa.table(
                {"code": np.arange(len(matrix)), "loadings": to_list_array(matrix)}
            )
        )
        factor = cls(df, *matrix.shape)
        factor._matrix = matrix
        return factor

    def entries(self, code_col: str = "code") -> DataFrame:
        """Explode to one row per element: its code aliased as ``code_col``, ``component`` and ``loading``."""
        return self.rows.select(
            F.col("code").alias(code_col),
            F.posexplode("loadings").alias("component", "loading"),
        )

    def head(self, n_rows: int) -> np.ndarray:
        """Collect the first ``n_rows`` rows."""
        table = (
            self.rows.filter(F.col("code") < n_rows)
            .select("code", "loadings")
            .toArrow()
            .sort_by("code")
        )
        return to_numpy_matrix(table["loadings"].combine_chunks()).reshape(
            table.num_rows, self.rank
        )

    def to_matrix(self) -> np.ndarray:
        """Collect and cache the full matrix. The caller must ensure that it fits in driver memory."""
        if self._matrix is None:
            self._matrix = self.head(self.size)
        return self._matrix
