"""Strict parsers for raw text. Values that do not exactly match the expected format become null.

Spark's built-in casts accept padding, signs and partial dates, so each value is validated by regex before casting.
This is also faster, because a failed cast throws an exception internally.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from spokeflow.functions.columns import as_column

_YEAR_PATTERN = r"(?!0000)\d{4}"
_ISO_DATE_PATTERN = rf"{_YEAR_PATTERN}-\d\d-\d\d"
_DAY_FIRST_DATE_PATTERN = rf"\d\d/\d\d/{_YEAR_PATTERN}"
_TIME_PATTERN = r"\d\d:\d\d(?::\d\d)?"
_UTC_OFFSET_PATTERN = r"Z|[+-](?:[01]\d|2[0-3])(?::?[0-5]\d)?"

# Match a CSV field, either quoted (with inner quotes doubled) or unquoted. Group 1 captures its content.
_QUOTED_FIELD_PATTERN = r'(?<=")(?:[^"]++|"")*+(?=")'
_UNQUOTED_FIELD_PATTERN = r'(?<!")[^",]*+(?!")'
_CSV_FIELD_PATTERN = f'"?+({_QUOTED_FIELD_PATTERN}|{_UNQUOTED_FIELD_PATTERN})"?+'
_CSV_END_MARKER = "end"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}
# Match a JSON string. Group 1 captures its content only if it is an object key.
_JSON_STRING_PATTERN = r'"(?:((?:[^"\\]++|\\.)*+)(?="\s*+:)|(?:[^"\\]++|\\.)*+)"'


def _is_full_match(text: Column | str, pattern: str) -> Column:
    return as_column(text).rlike(rf"\A{pattern}\z")


def _cast_if_matches(text: Column | str, pattern: str, data_type: str) -> Column:
    return F.when(_is_full_match(text, pattern), as_column(text).try_cast(data_type))


def parse_integer(text: Column | str) -> Column:
    """Parse an integer of up to 18 digits with an optional minus sign."""
    return _cast_if_matches(text, r"-?\d{1,18}", "bigint")


def parse_count(text: Column | str) -> Column:
    """Parse an unsigned integer of up to nine digits."""
    return _cast_if_matches(text, r"\d{1,9}", "int")


def parse_decimal(text: Column | str) -> Column:
    """Parse a plain decimal such as ``-0.12`` as a double, rejecting exponents, commas and padding."""
    return _cast_if_matches(text, r"-?\d+(?:\.\d+)?", "double")


def parse_date(text: Column | str) -> Column:
    """Parse a date in ``yyyy-MM-dd`` format."""
    return _cast_if_matches(text, _ISO_DATE_PATTERN, "date")


def parse_feed_timestamp(text: Column | str) -> Column:
    """Parse a timestamp in ``yyyy-MM-ddTHH:mm`` format."""
    return _cast_if_matches(text, rf"{_ISO_DATE_PATTERN}T\d\d:\d\d", "timestamp_ntz")


def parse_trip_time(text: Column | str) -> Column:
    """Parse a timestamp in ``dd/MM/yyyy HH:mm`` or ``yyyy-MM-dd HH:mm`` format, with optional seconds."""
    text = as_column(text)
    day = text.substr(1, 2)
    month = text.substr(4, 2)
    year = text.substr(7, 4)
    time_part = text.substr(11, 9)
    return (
        F.when(
            _is_full_match(text, f"{_DAY_FIRST_DATE_PATTERN} {_TIME_PATTERN}"),
            F.concat(F.concat_ws("-", year, month, day), time_part),
        )
        .when(_is_full_match(text, f"{_ISO_DATE_PATTERN} {_TIME_PATTERN}"), text)
        .try_cast("timestamp_ntz")
    )


def parse_local_timestamp(text: Column | str) -> Column:
    """Parse an ISO timestamp as local time, ignoring any trailing UTC offset such as ``Z`` or ``+01:00``."""
    pattern = rf"\A({_ISO_DATE_PATTERN}[ T]\d\d:\d\d(?::\d\d(?:\.\d{{1,9}})?)?)(?:{_UTC_OFFSET_PATTERN})?\z"
    return F.nullif(F.regexp_extract(text, pattern, 1), F.lit("")).try_cast(
        "timestamp_ntz"
    )


def split_csv(line: Column | str) -> Column:
    """Split a CSV line into an array of its fields followed by an end marker.

    A malformed field consumes the rest of the line, including the marker, so a single pass both splits and
    validates the line. See :func:`csv_field_count` and :func:`csv_value`.
    """
    return F.regexp_extract_all(
        F.concat(line, F.lit(f",{_CSV_END_MARKER},")),
        F.lit(f"(?s){_CSV_FIELD_PATTERN},|.+"),
        1,
    )


def csv_field_count(fields: Column | str) -> Column:
    """Return the number of fields found by :func:`split_csv`, or null if the line is malformed."""
    return F.when(F.element_at(fields, -1) == _CSV_END_MARKER, F.array_size(fields) - 1)


def csv_value(field: Column) -> Column:
    """Return the unescaped value of a field from :func:`split_csv`, or null if it is empty."""
    return F.when(field != "", F.replace(field, F.lit('""'), F.lit('"')))


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value`` via a single-element array, so repeated references do not re-evaluate it."""
    return F.transform(F.array(value), func)[0]


def _parse_json_by_level(
    text: Column, masked_json: Column, data_type: DataType
) -> Column:
    """Parse valid JSON recursively, so that a type mismatch nulls only the affected value.

    Spark returns string values without their quotes. ``masked_json``, the same JSON with its string values
    emptied, distinguishes a real object or array from a string that looks like one.
    """
    if isinstance(data_type, ArrayType):
        raw_items, masked_items = (
            F.from_json(json_col, "array<string>") for json_col in (text, masked_json)
        )
        elements = F.zip_with(
            raw_items,
            masked_items,
            lambda raw, masked: _parse_json_by_level(
                raw, masked, data_type.elementType
            ),
        )
        return F.when(masked_json.startswith("["), elements)
    if isinstance(data_type, StructType):
        string_schema = ", ".join(f"`{field.name}` string" for field in data_type)

        def parse_fields(pair: Column) -> Column:
            parsed_fields = {
                field.name: _parse_json_by_level(
                    pair[0][field.name], pair[1][field.name], field.dataType
                )
                for field in data_type
            }
            return F.struct(
                *(value.alias(name) for name, value in parsed_fields.items())
            )

        parsed_pair = F.array(
            F.from_json(text, string_schema), F.from_json(masked_json, string_schema)
        )
        return F.when(
            masked_json.startswith("{"), _bind_once(parsed_pair, parse_fields)
        )
    if isinstance(data_type, StringType):
        return text
    return (
        F.when(masked_json == "", text.cast("variant"))
        .otherwise(F.try_parse_json(text))
        .try_cast(data_type)
    )


def parse_json(text: Column | str, schema: str) -> Column:
    """Parse a JSON document using ``schema``. Return null unless the entire text is a single valid JSON value.

    A field or element that cannot be cast to its type becomes null without affecting the others. For duplicate
    keys, the last value is used. The rare documents that ``from_json`` rejects fall back to recursive parsing.
    """
    # The parser stops after the first value. Detect trailing content with a sentinel the text cannot contain: its own hash.
    text, sentinel = as_column(text), F.md5(text)
    wrapped = F.concat(
        F.lit('{"all":{"body":'), text, F.lit(',"'), sentinel, F.lit('":null}}')
    )

    def parse_wrapped(body_schema: str) -> Column:
        return F.from_json(
            wrapped,
            f"all map<string, {body_schema}>, misfit string",
            _STRICT_JSON_OPTIONS,
        )

    def is_fully_parsed(document: Column) -> Column:
        return document.misfit.isNull() & (
            F.map_keys(document.all) == F.array(F.lit("body"), sentinel)
        )

    masked_json = F.btrim(
        F.regexp_replace(text, _JSON_STRING_PATTERN, '"$1"'), F.lit(" \t\r\n")
    )
    fallback = F.when(
        _bind_once(parse_wrapped("string"), is_fully_parsed),
        _parse_json_by_level(text, masked_json, DataType.fromDDL(schema)),
    )
    return _bind_once(
        parse_wrapped(schema),
        lambda parsed: F.when(is_fully_parsed(parsed), parsed.all["body"]).otherwise(
            fallback
        ),
    )


def json_number(variant: Column | str) -> Column:
    """Return a variant as a double if it is a JSON number. Quoted numbers keep their quotes and cast to null."""
    return F.to_json(variant).try_cast("double")
