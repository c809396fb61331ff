"""CSV and text files for exchanging data with other tools.

The CSV dialect preserves whitespace, quotes, line breaks and the distinction between null and empty strings.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from spokeflow.sources.tables import Table

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files to a new directory, each with a header row."""
    df.write.options(
        **_CSV_OPTIONS, timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
    ).csv(path)


def read_csv(
    spark: SparkSession,
    paths: str | list[str],
    schema: StructType | str,
    *,
    multi_line: bool
) -> DataFrame:
    """Read CSV files with a header and an explicit schema. Values of the wrong type become null.

    ``multi_line`` allows line breaks in quoted values, but makes files unsplittable, so each is read by one task.
    """
    # Unquoted empty fields are null regardless of nullValue. Use a random one, as a fixed one could match real data.
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS, multiLine=multi_line, nullValue=uuid.uuid4().hex)
        .csv(paths)
    )


class CsvTable(Table):
    """A table stored as CSV files with a header. Reading a previous run's export requires ``schema``."""

    def _save(self, df: DataFrame, path: str) -> None:
        write_csv(df, path)

    def _load(self, paths: list[str]) -> DataFrame:
        return read_csv(self.spark, paths, self.schema, multi_line=True)


class TextTable(Table):
    """A table with a single string column, stored as one line per row and read back as ``value``."""

    def _save(self, df: DataFrame, path: str) -> None:
        df.write.text(path)

    def _load(self, paths: list[str]) -> DataFrame:
        return self.spark.read.text(paths)


class MatrixCsvTable(Table):
    """A table of ``startdate`` and a ``balances`` array of length ``width``, stored with one CSV column per element.

    A query plan with thousands of columns would not compile. A JSON integer array without its brackets
    is already a valid CSV line, so the arrays are serialized and parsed as JSON instead.
    """

    def __init__(self, spark: SparkSession, path: str, width: int) -> None:
        super().__init__(spark, path)
        self._header = ",".join(["startdate", *map(str, range(width))])

    def _save(self, df: DataFrame, path: str) -> None:
        lines_df = df.selectExpr(
            "concat_ws(',', string(startdate), btrim(to_json(balances), '[]'))"
        )
        # Write the single column with a different separator so its commas do not trigger quoting.
        lines_df.toDF(self._header).write.csv(path, header=True, sep=";")

    def _load(self, paths: list[str]) -> DataFrame:
        return (
            self.spark.read.text(paths)
            .filter("NOT startswith(value, 'startdate')")
            .selectExpr(
                "CAST(substring_index(value, ',', 1) AS timestamp_ntz) AS startdate",
                "from_json(concat(regexp_replace(value, '^[^,]*,', '['), ']'), 'array<bigint>') AS balances",
            )
        )
