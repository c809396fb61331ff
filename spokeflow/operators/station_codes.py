"""Dictionary encoding of station names as integers, to keep strings out of large shuffles and sorts.

A lookup table has two columns: a label and its code. Lookups are materialized so that Spark knows
their size and broadcasts them only when they are small.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeflow.operators.flows import ROUTE
from spokeflow.operators.ordering import IndexedRows, add_row_index

ROUTE_CODES = ("so_code", "sd_code")


def assign_station_codes(routes: DataFrame) -> IndexedRows:
    """Assign a ``code`` to each distinct origin or destination ``station_name``, ordered by name."""
    station_names = (
        routes.select(F.explode(F.array(*ROUTE)).alias("station_name"))
        .dropna()
        .distinct()
    )
    return add_row_index(station_names, "station_name", "code")


def with_station_codes(routes: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add ``so_code`` and ``sd_code`` by joining each route's origin and destination names to the lookup."""
    for name_col, code_col in zip(ROUTE, ROUTE_CODES):
        routes = routes.join(lookup.toDF(name_col, code_col), name_col)
    return routes
