"""String normalization and strict parsing of numbers, dates and lists.

Every parser returns null for malformed input, regardless of ANSI mode.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from timepoint.functions.common import ColumnOrName, as_column

SERVICE_DATE_FORMAT = "dd/MMM/yy"

INTEGER_PATTERN = r"[+-]?\d+"
DECIMAL_PATTERN = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+"
# Possessive quantifiers prevent a stack overflow in the regex engine on long lists.
_NUMBER_LIST_PATTERN = (
    rf" *\[ *+(?:{DECIMAL_PATTERN} *+(?:, *+{DECIMAL_PATTERN} *+)*+)?\] *"
)


def is_full_match(text: ColumnOrName, pattern: str) -> Column:
    """Return whether the entire string matches the pattern."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def clean_text(text: ColumnOrName) -> Column:
    """Lowercase a string and trim surrounding spaces. Tabs and non-breaking spaces are preserved."""
    return F.lower(F.trim(text))


def series_key(columns: Sequence[ColumnOrName], sep: str = "_") -> Column:
    """Concatenate columns into an item ID. Returns null if any column is null rather than skipping it."""
    parts = [part for column in columns for part in (F.lit(sep), as_column(column))]
    return F.concat(*parts[1:])


def parse_integer(text: ColumnOrName, data_type: DataType | str = "bigint") -> Column:
    """Parse an optionally signed integer; null if it contains spaces or overflows ``data_type``."""
    return F.when(
        is_full_match(text, INTEGER_PATTERN), as_column(text).try_cast(data_type)
    )


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse a decimal number, allowing an exponent and surrounding spaces; null for ``NaN`` or ``1e999``."""
    number = F.when(
        is_full_match(text, f" *{DECIMAL_PATTERN} *"),
        as_column(text).try_cast("double"),
    )
    return F.when(F.abs(number) < float("inf"), number)


def _split_to_doubles(delimited_text: Column) -> Column:
    empty_array = F.array().cast("array<double>")
    return F.when(delimited_text == "", empty_array).otherwise(
        F.split(delimited_text, ",").try_cast("array<double>")
    )


def parse_number_list(text: ColumnOrName, last: int | None = None) -> Column:
    """Parse a string like ``[1.0, 2.5]`` into an array, optionally keeping only the final ``last`` values.

    The entire string is always validated. Returns null if any part is malformed or overflows, like ``1e999``.
    """
    delimited_text = F.btrim(text, F.lit("[] "))
    all_values = _split_to_doubles(delimited_text)
    # Overflow requires an exponent or hundreds of digits, so most lists can skip the cast for this check.
    all_finite = F.when(
        delimited_text.rlike(r"[eE]|\d{309}"),
        F.forall(all_values, lambda value: F.abs(value) < float("inf")),
    )
    values = (
        all_values
        if last is None
        else _split_to_doubles(F.substring_index(delimited_text, ",", -last))
    )
    return F.when(
        is_full_match(text, _NUMBER_LIST_PATTERN) & all_finite.otherwise(True), values
    )


def format_number_list(values: ColumnOrName) -> Column:
    """Format an array as a string like ``[1.0, 2.5]`` that round-trips through :func:`parse_number_list`."""
    return as_column(values).cast("string")


def format_run_length_list(values: ColumnOrName, counts: ColumnOrName) -> Column:
    """Expand run-length encoded values into :func:`format_number_list` format, formatting each value only once."""

    def format_run(value: Column, count: Column) -> Column:
        return F.repeat(F.concat(F.lit(", "), value.cast("string")), count)

    delimited_text = F.array_join(F.zip_with(values, counts, format_run), "")
    return F.concat(F.lit("["), F.substr(delimited_text, F.lit(3)), F.lit("]"))
