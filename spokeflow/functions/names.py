"""Conversions between station names, normalized keys and display titles."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing spaces, tabs and line breaks."""
    return F.btrim(text, F.lit(" \t\r\n"))


def station_key(name: Column | str) -> Column:
    """The key that spellings of one station share: "St. Ida's Row, Elm" is ``st_idas_row__elm``."""
    return F.translate(F.lower(trim_whitespace(name)), ", .()&'", "__")


def station_title(key: Column | str) -> Column:
    """A key made readable again: ``st_idas_row__elm`` is "St Idas Row, Elm"."""
    spaced_name = F.replace(
        F.replace(key, F.lit("__"), F.lit(", ")), F.lit("_"), F.lit(" ")
    )
    words = F.split(spaced_name, r"(?<!\p{L})(?=\p{L})")
    capitalized_words = F.transform(
        words, lambda word: F.overlay(word, F.upper(F.left(word, F.lit(1))), 1, 1)
    )
    return F.array_join(capitalized_words, "")


def model_file_station(path: Column | str) -> Column:
    """Extract the station from a model file path: the text between the last hyphen and the next dot."""
    return F.substring_index(F.substring_index(path, "-", -1), ".", 1)
