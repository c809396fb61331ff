"""Saved models and the log of training and evaluation runs."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeflow.functions.columns import is_finite
from spokeflow.functions.names import model_file_station
from spokeflow.functions.times import timestamp_ntz_literal
from spokeflow.sources.tables import Table

MODEL_SCHEMA = "station string, kind string, fitted_at timestamp_ntz, trained_to timestamp_ntz, state string"
RUN_SCHEMA = "station string, kind string, logged_at timestamp_ntz, parameters string, metrics map<string,double>"


def _utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def _filter_by_station(rows: DataFrame, station: str | None) -> DataFrame:
    return rows if station is None else rows.filter(F.col("station") == station)


class ModelStore:
    """Manages the append-only ``models`` and ``run_log`` tables under one root directory.

    Fitted parameters are serialized as JSON, so all model kinds share a table and loading executes no code.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.models = Table(spark, f"{root}/models", MODEL_SCHEMA)
        self.runs = Table(spark, f"{root}/run_log", RUN_SCHEMA)

    def save(
        self, fitted_models: DataFrame, kind: str, trained_to: datetime | None
    ) -> datetime:
        """Append one model per row and return their ``fitted_at``. All columns except ``station`` form the state."""
        fitted_at = _utc_now()
        trained_to_col = (
            timestamp_ntz_literal(trained_to)
            if trained_to
            else F.lit(None).cast("timestamp_ntz")
        )
        models = fitted_models.select(
            "station",
            F.lit(kind).alias("kind"),
            timestamp_ntz_literal(fitted_at).alias("fitted_at"),
            trained_to_col.alias("trained_to"),
            F.to_json(
                F.struct(*(name for name in fitted_models.columns if name != "station"))
            ).alias("state"),
        )
        self.models.append(models)
        return fitted_at

    def newest(
        self,
        kind: str,
        state_schema: str,
        station: str | None = None,
        fitted_at: datetime | None = None,
    ) -> DataFrame:
        """Return ``station``, ``trained_to`` and the state columns of each station's latest model of ``kind``.

        If ``fitted_at`` is given, only models from that training run are considered.
        """
        models = self.models.read()
        return (
            _filter_by_station(
                (
                    models.filter(
                        F.col("fitted_at") == timestamp_ntz_literal(fitted_at)
                    )
                    if fitted_at
                    else models
                ),
                station,
            )
            .filter(F.col("kind") == kind)
            .groupBy("station")
            .agg(F.max_by(F.struct("trained_to", "state"), "fitted_at").alias("model"))
            .select(
                "station",
                "model.trained_to",
                F.inline(F.array(F.from_json("model.state", state_schema))),
            )
        )

    def log(
        self,
        rows: DataFrame,
        kind: Column | str,
        param_cols: Sequence[str],
        metric_cols: Sequence[str],
    ) -> None:
        """Append one run log entry per row from the given parameter and metric columns."""
        entries = rows.select(
            "station",
            F.lit(kind).alias("kind"),
            timestamp_ntz_literal(_utc_now()).alias("logged_at"),
            F.to_json(F.struct(*param_cols)).alias("parameters"),
            F.map_from_arrays(
                F.lit(list(metric_cols)), F.array(*metric_cols).cast("array<double>")
            ).alias("metrics"),
        )
        self.runs.append(entries)


def get_latest_model_files(listing: DataFrame, station: str | None = None) -> DataFrame:
    """Return the latest published model file and the version count for each station."""
    latest_file = F.max_by(
        F.struct(*listing.columns), F.struct("updated_at", "file_path")
    )
    return (
        listing.filter(F.col("file_path").startswith("models/"))
        .withColumn("station", model_file_station("file_path"))
        .transform(_filter_by_station, station)
        .groupBy("station")
        .agg(latest_file.alias("file"), F.count("*").alias("n_versions"))
        .select("station", "file.*", "n_versions")
    )


def is_valid_model() -> Column:
    """Return whether a model's state is complete and finite, as required for forecasting."""
    is_complete = F.expr("trained_to IS NOT NULL AND array_size(season) > 0")
    return is_complete & is_finite("base_level") & F.forall("season", is_finite)
