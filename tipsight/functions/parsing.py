"""Parse string columns into typed values. Malformed values become null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Eighteen digits always fit in a bigint. IDs exported as floats have a trailing ".0".
_ID_PATTERN = r"\A([0-9]{1,18})(?:\.0)?\z"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"(?:[ T](?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,6})?)?\z"
)
_TRUE_VALUES = ("true", "1", "1.0")
_FALSE_VALUES = ("false", "0", "0.0")

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^,"]*+)'


def parse_id(text: Column) -> Column:
    """Parse up to 18 digits, optionally followed by `.0`, as a bigint."""
    return F.regexp_extract(F.trim(text), _ID_PATTERN, 1).try_cast("bigint")


def parse_timestamp(text: Column) -> Column:
    """Parse `yyyy-MM-dd`, with an optional time of up to microsecond precision, as `timestamp_ntz`."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(_TIMESTAMP_PATTERN), trimmed.try_cast("timestamp_ntz"))


def parse_tip(text: Column) -> Column:
    """Parse a case-insensitive boolean or a 0/1 number as 1 or 0."""
    normalised = F.lower(F.trim(text))
    return F.when(normalised.isin(*_TRUE_VALUES), 1).when(
        normalised.isin(*_FALSE_VALUES), 0
    )


def parse_csv_fields(record: Column, num_fields: int) -> Column:
    """Split a CSV record into unquoted fields, or return null unless it has exactly `num_fields` valid ones.

    A valid field has no commas or quotes, or is fully quoted with inner quotes doubled. Empty fields
    become null. `from_csv` is unsuitable because it silently repairs stray and unclosed quotes.
    """
    is_well_formed = record.rlike(
        rf"\A{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN}){{{num_fields - 1}}}\z"
    )
    fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_CSV_FIELD_PATTERN}),"), 1
    )
    return F.when(is_well_formed, F.transform(fields, _unquote))


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )
