"""Persistence for Tucker decompositions: the core as Parquet and each factor matrix as its own CSV table."""

from collections.abc import Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeflow.session import run_concurrently
from spokeflow.sources.exports import CsvTable
from spokeflow.sources.tables import Table
from spokeflow.tensors.matrices import DESTINATION, ORIGIN, TIME, Factor
from spokeflow.tensors.tucker import Tucker

# Name and data type of the label column for each axis.
_LABELS = {
    ORIGIN: ("station_name", "string"),
    DESTINATION: ("station_name", "string"),
    TIME: ("startdate", "timestamp_ntz"),
}
_CORE_INDEX = [f"{axis}_component" for axis in _LABELS]


def _component_names(rank: int) -> list[str]:
    return [f"component_{index}" for index in range(rank)]


class TuckerStore:
    """Manages the ``core``, ``origin_factor``, ``destination_factor`` and ``time_factor`` tables in one folder."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder
        self._core = Table(spark, f"{folder}/core")

    def save(self, model: Tucker, labels: Mapping[str, DataFrame]) -> None:
        """Save a model. ``labels`` holds a lookup table per axis from ``code`` to ``station_name`` or ``startdate``."""
        save_jobs = (
            partial(self._save_factor, axis, getattr(model, axis), labels[axis])
            for axis in _LABELS
        )
        run_concurrently(self._spark, partial(self._save_core, model.core), *save_jobs)

    def load(self, n_stations: int, n_times: int) -> Tucker:
        """Load the saved model for a tensor with the given dimensions. Each factor includes its label column."""
        entries = self._core.read().toArrow()
        index = tuple(entries[name].to_numpy() for name in _CORE_INDEX)
        core = np.zeros([components.max(initial=-1) + 1 for components in index])
        core[index] = entries["value"].to_numpy()
        return Tucker(
            core,
            *map(
                self._load_factor,
                _LABELS,
                (n_stations, n_stations, n_times),
                core.shape,
            ),
        )

    def _factor_table(self, axis: str, rank: int) -> CsvTable:
        columns = [
            "code bigint",
            " ".join(_LABELS[axis]),
            *(f"{name} double" for name in _component_names(rank)),
        ]
        return CsvTable(
            self._spark, f"{self._folder}/{axis}_factor", ", ".join(columns)
        )

    def _save_core(self, core: np.ndarray) -> None:
        index = np.indices(core.shape, np.int32).reshape(core.ndim, core.size)
        entries = pa.table([*index, core.ravel()], [*_CORE_INDEX, "value"])
        self._core.replace(self._spark.createDataFrame(entries).coalesce(1))

    def _save_factor(self, axis: str, factor: Factor, labels_df: DataFrame) -> None:
        component_exprs = (
            f"loadings[{index}] AS {name}"
            for index, name in enumerate(_component_names(factor.rank))
        )
        wide_df = factor.rows.join(labels_df, "code", "left").selectExpr(
            "code", _LABELS[axis][0], *component_exprs
        )
        self._factor_table(axis, factor.rank).replace(wide_df)

    def _load_factor(self, axis: str, size: int, rank: int) -> Factor:
        loadings = (
            F.array(*_component_names(rank)).cast("array<double>").alias("loadings")
        )
        return Factor(
            self._factor_table(axis, rank)
            .read()
            .select("code", _LABELS[axis][0], loadings),
            size,
            rank,
        )
