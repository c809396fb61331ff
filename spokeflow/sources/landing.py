"""Read and write trip CSV files in the landing directory.

A directory is described by a listing like the ``trip_files`` table, with two extra columns: ``entry``, the
file's name within the directory, and ``line_end``, its line separator (null to accept any line break).
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeflow.functions.columns import prevent_inlining
from spokeflow.functions.parsing import csv_field_count, csv_value, split_csv
from spokeflow.session import task_count
from spokeflow.sources.folders import Folder, escape_glob
from spokeflow.sources.trip_files import FIELD_HEADERS, get_file_layouts, typed_trips

LINES_PER_PART = 100_000
# Landed files use CRLF line endings (RFC 4180). Embedded carriage returns are escaped as CR NUL (RFC 854),
# so a line break inside a name cannot terminate the record and the files remain splittable.
_LINE_END = "\r\n"
_INNER_RETURN, _STUFFED_RETURN = "\r", "\r\0"


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """List a directory of downloaded files, reading only the first split of each to get its header."""
    # Spark reports URI-encoded file names, in which a plus sign is literal and must not decode to a space.
    file_name = F.expr("url_decode(replace(_metadata.file_name, '+', '%2B'))")
    return (
        spark.read.text(folder)
        .filter("_metadata.file_block_start = 0")
        .select(
            file_name.alias("entry"),
            "value",
            F.monotonically_increasing_id().alias("line_id"),
        )
        .groupBy("entry")
        .agg(F.min_by("value", "line_id").alias("header_line"))
        .withColumns({"listed_name": F.col("entry"), "line_end": F.lit(None)})
    )


def land_files(
    lines: DataFrame,
    listing: DataFrame,
    folder: str,
    lines_per_part: int = LINES_PER_PART,
) -> DataFrame:
    """Write ``lines`` as CSV files with headers and return the directory listing.

    Each source file becomes one partition directory. Large files are distributed across tasks in chunks of
    ``lines_per_part`` line IDs, and each task writes its lines as one part file with the header.
    """
    spark = lines.sparkSession
    n_tasks = task_count(lines.sparkSession)
    task_id = F.expr(
        f"int(pmod(file_id % {n_tasks} + line_id DIV {lines_per_part}, {n_tasks}))"
    )
    data_lines = lines.select(task_id.alias("task"), "file_id", "line_id", "csv_line")
    headers = data_lines.select("task", "file_id").distinct().join(listing, "file_id")
    (
        data_lines.unionByName(
            headers.selectExpr("task", "file_id", "header_line AS csv_line"),
            allowMissingColumns=True,
        )
        .repartitionById(n_tasks, "task")
        .sortWithinPartitions("file_id", F.asc_nulls_first("line_id"))
        .select(
            "file_id",
            F.replace("csv_line", F.lit(_INNER_RETURN), F.lit(_STUFFED_RETURN)).alias(
                "line"
            ),
        )
        .write.partitionBy("file_id")
        .text(folder, lineSep=_LINE_END)
    )
    listed_entries = listing.withColumns(
        {"entry": F.concat(F.lit("file_id="), "file_id"), "line_end": F.lit(_LINE_END)}
    )
    written_entries = spark.createDataFrame(
        pa.table({"entry": pa.array(Folder(spark, folder).names(), pa.string())})
    )
    return listed_entries.join(written_entries, "entry", "left_semi")


def _parse_trip_fields(
    lines: DataFrame, n_fields: int, positions: Sequence[int | None]
) -> DataFrame:
    """Extract the trip fields as strings from lines that share a header layout."""
    field_positions = {
        name: position
        for name, position in zip(FIELD_HEADERS, positions)
        if position is not None
    }
    return (
        lines.select(prevent_inlining(split_csv("value")).alias("fields"))
        .filter(csv_field_count("fields") == n_fields)
        .select(
            *(
                csv_value(F.get("fields", position)).alias(name)
                for name, position in field_positions.items()
            )
        )
    )


def read_trips(listing: DataFrame, folder: str) -> DataFrame:
    """Read trips from the selected files in a directory, using an explicit schema per header layout.

    Only file names and layouts are collected to the driver, where Spark needs them anyway to plan the scan.
    """
    spark = listing.sparkSession
    files = (
        get_file_layouts(listing)
        .filter("n_fields IS NOT NULL")
        .select("entry", "line_end", "n_fields", "positions")
    )
    paths_by_layout: dict[tuple, list[str]] = {}
    for entry, line_end, n_fields, positions in files.collect():
        path = f"{folder}/{escape_glob(entry)}"
        paths_by_layout.setdefault((line_end, n_fields, tuple(positions)), []).append(
            path
        )

    raw_trips = spark.range(0).selectExpr(
        *(f"string(NULL) AS {name}" for name in FIELD_HEADERS)
    )
    for (line_end, n_fields, positions), paths in paths_by_layout.items():
        lines = spark.read.text(paths, lineSep=line_end, recursiveFileLookup=True)
        if line_end:
            lines = lines.withColumn(
                "value",
                F.replace("value", F.lit(_STUFFED_RETURN), F.lit(_INNER_RETURN)),
            )
        raw_trips = raw_trips.unionByName(
            _parse_trip_fields(lines, n_fields, positions), allowMissingColumns=True
        )
    # This filter also drops header lines, since they have no valid start time.
    return typed_trips(raw_trips.select(*FIELD_HEADERS)).filter(
        "start_date IS NOT NULL"
    )
