"""Linear regression of city-wide demand on a lookback window of weather and calendar features.

Demand varies by hour of week, and the effects of weather, holidays and strikes interact with the
hour of day. Each effect therefore has one coefficient per level of its categorical factor.
"""

from typing import NamedTuple

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeflow.functions.times import HOURS_PER_DAY, HOURS_PER_WEEK
from spokeflow.functions.vectors import array_literal, one_hot
from spokeflow.sources.feeds import WEATHER

WINDOW_COLUMNS = (
    *WEATHER,
    "weekday",
    "strike",
    "school_holidays",
    "hour",
    "day",
    "month",
)
_AVERAGED_COLUMNS = ("temperature", "rainfall")
_RIDGE_PENALTY = 1e-4


class _Effect(NamedTuple):
    """A regression term: ``amount`` times the coefficient for ``level``, one of ``n_levels`` categories.

    ``amount`` and ``level`` are SQL expressions over the model inputs.
    """

    amount: str
    level: str = "0"
    n_levels: int = 1


_EFFECTS = (
    _Effect("1D", f"int(weekday * {HOURS_PER_DAY} + hour)", HOURS_PER_WEEK),
    _Effect("1D", "int(month) % 12", 12),
    *(
        _Effect(name, "int(hour)", HOURS_PER_DAY)
        for name in ("temperature", "rainfall", "school_holidays", "strike")
    ),
    *(_Effect(name) for name in ("snowfall", "cloudcover", "wind_speed")),
    *(_Effect(f"mean_{name}") for name in _AVERAGED_COLUMNS),
)


def extract_model_inputs(windows_df: DataFrame) -> DataFrame:
    """Replace ``features`` with its latest row and its mean temperature and rainfall. Nulls are treated as 0."""

    def feature_sql(row_expr: str, name: str) -> str:
        return f"coalesce({row_expr}[{WINDOW_COLUMNS.index(name)}], 0)"

    latest_exprs = (
        f"{feature_sql('element_at(features, -1)', name)} AS {name}"
        for name in WINDOW_COLUMNS
    )
    mean_exprs = (
        f"aggregate(features, 0D, (total, earlier) -> total + {feature_sql('earlier', name)}) / size(features) AS mean_{name}"
        for name in _AVERAGED_COLUMNS
    )
    return windows_df.selectExpr("* EXCEPT (features)", *latest_exprs, *mean_exprs)


class DemandModel(NamedTuple):
    """Fitted coefficients, concatenated in ``_EFFECTS`` order, and the intercept."""

    weights: list[float]
    intercept: float

    @classmethod
    def fit(cls, inputs_df: DataFrame) -> "DemandModel":
        """Regress ``target_scaled`` on :func:`extract_model_inputs` output using distributed normal equations."""
        if inputs_df.isEmpty():
            return cls([0.0] * sum(effect.n_levels for effect in _EFFECTS), 0.0)
        features = F.concat(
            *(
                one_hot(F.expr(effect.level), F.expr(effect.amount), effect.n_levels)
                for effect in _EFFECTS
            )
        )
        train_df = inputs_df.select(
            array_to_vector(features).alias("features"),
            F.col("target_scaled").alias("label"),
        )
        model = LinearRegression(solver="normal", regParam=_RIDGE_PENALTY).fit(train_df)
        return cls(model.coefficients.toArray().tolist(), model.intercept)

    def output(self) -> Column:
        """Return the predicted scaled demand for a row from :func:`extract_model_inputs`."""
        prediction, offset = F.lit(self.intercept), 0
        for effect in _EFFECTS:
            effect_weights = array_literal(
                self.weights[offset : offset + effect.n_levels]
            )
            prediction += effect_weights[F.expr(effect.level)] * F.expr(effect.amount)
            offset += effect.n_levels
        return prediction
