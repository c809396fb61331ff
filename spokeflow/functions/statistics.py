"""Statistical constants and metrics shared across jobs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from spokeflow.functions.columns import as_column

# Z-score for a two-sided 95% interval of a normal distribution.
Z_95 = 1.96
QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def error_metrics(forecast: Column | str = "forecast") -> list[Column]:
    """Return n_hours, mse, mae and rmse aggregates over rows where ``actual`` and ``forecast`` are both non-null."""
    error = F.col("actual").cast("double") - as_column(forecast)
    mse = F.avg(error * error)
    return [
        F.count(error).alias("n_hours"),
        mse.alias("mse"),
        F.avg(F.abs(error)).alias("mae"),
        F.sqrt(mse).alias("rmse"),
    ]
