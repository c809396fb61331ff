"""Apply a NumPy function to each station's row on the executors, without a shuffle."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import cache
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def _to_python(value: pa.Scalar) -> Any:
    if isinstance(value, pa.ListScalar) and value.is_valid:
        return value.values.to_numpy(zero_copy_only=False).astype(float)
    return value.as_py()


def map_stations(
    frame: DataFrame,
    compute: Callable[..., Mapping[str, Any]],
    inputs: Sequence[str],
    schema: str,
    setup: Callable[[], Any] | None = None,
) -> DataFrame:
    """Apply ``compute`` to each row, replacing the ``inputs`` columns with the output columns in ``schema``.

    ``compute`` receives the inputs positionally, with array columns as NumPy float arrays. Columns missing
    from its result are null. Use ``setup`` for initialisation shared by all stations: it runs once per task,
    and its result is passed as the first argument to ``compute``.
    """
    passthrough_schema = frame.drop(*inputs).schema
    result_schema = StructType.fromDDL(schema)
    arrow_result_schema = to_arrow_schema(result_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        get_setup_args = cache(lambda: [setup()] if setup else [])
        for batch in batches:
            for index in range(batch.num_rows):
                result = compute(
                    *get_setup_args(),
                    *(_to_python(batch[name][index]) for name in inputs)
                )
                passthrough_row = batch.select(passthrough_schema.names).take([index])
                result_row = pa.RecordBatch.from_pylist([result], arrow_result_schema)
                yield pa.record_batch(
                    passthrough_row.columns + result_row.columns,
                    passthrough_schema.names + result_schema.names,
                )

    return frame.mapInArrow(
        process_partition, StructType(passthrough_schema.fields + result_schema.fields)
    )
