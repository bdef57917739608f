"""Readers for Parquet written by other tools, using file footers to detect timestamp encodings."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tipsight.errors import InputError
from tipsight.functions.calendar import from_epoch_micros, to_local_time
from tipsight.operators.frames import union_all
from tipsight.sources.schemas import to_ddl, require_columns
from tipsight.sources.storage import SharedPath

# Timestamp encodings that need conversion. Spark can read nanosecond timestamps only as integers.
_NANOS = "TIMESTAMP(NANOS,false)"
_NANOS_UTC = "TIMESTAMP(NANOS,true)"
_INSTANT = "instant"
_READ_TYPES = {_NANOS: "bigint", _NANOS_UTC: "bigint", _INSTANT: "timestamp"}

# Sentinels that a stream reads when a file is missing a column. Booleans have no unused value.
_MISSING_COLUMN_SENTINELS = {
    "bigint": "-9223372036854775783L",
    "int": "-2147483629",
    "string": "'(the column is absent from this file)'",
    "timestamp": "timestamp '9999-12-30 23:59:59.999983Z'",
    "timestamp_ntz": "timestamp_ntz '9999-12-30 23:59:59.999983'",
}

# (column name, encoding) pairs for the timestamp columns that need conversion.
TimestampEncodings = frozenset[tuple[str, str]]


def read_parquet(path: SharedPath, columns: Mapping[str, str], zone: str) -> DataFrame:
    """Read a Parquet table, rounding any nanosecond timestamps down to microseconds.

    Like Spark, this infers the schema from the first file. If that file uses nanoseconds, every
    footer is read, since a file with a different unit would otherwise be silently misread.
    """
    first_file = next(path.data_files(), None)
    if first_file is None:
        raise InputError(f"No Parquet file in {path.uri}")
    if all(
        encoding == _INSTANT
        for _, encoding in _detect_timestamp_encodings(first_file[0], columns)
    ):
        return path.spark.read.parquet(path.uri)
    file_groups = _group_files_by_timestamp_encodings(path, columns)
    if len(file_groups) == 1:
        file_groups = dict.fromkeys(file_groups, [path.uri])
    return union_all(
        _convert_timestamps(
            path.spark.read.schema(_schema(columns, encodings)).parquet(*files),
            encodings,
            zone,
        )
        for encodings, files in file_groups.items()
    )


def stream_parquet(
    path: SharedPath, columns: Mapping[str, str], zone: str, files_per_batch: int | None
) -> DataFrame:
    """Stream Parquet files, failing on missing columns that Spark would otherwise read as null.

    Existing files are validated up front and raise `InputError` if a column is missing. A file
    that arrives later fails its micro-batch instead, unless only boolean columns are missing.
    """
    encodings, *other_encodings = _group_files_by_timestamp_encodings(
        path, columns
    ) or [TimestampEncodings()]
    if other_encodings:
        raise InputError(
            f"The files in {path.uri} store times in different units or zones"
        )
    schema = _schema(columns, encodings)
    has_required_columns = F.lit(True)
    for field in schema:
        if sentinel := _MISSING_COLUMN_SENTINELS.get(field.dataType.simpleString()):
            field.metadata = {"EXISTS_DEFAULT": sentinel}
            error_expr = F.raise_error(
                f"Missing columns in a file of {path.uri}: {field.name}"
            )
            has_required_columns = F.when(
                F.col(field.name) == F.expr(sentinel), error_expr
            ).otherwise(has_required_columns)

    reader = path.spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # File stream sources accept only directories and globs, so pass a single file as a glob.
    folder, slash, file_name = path.uri.rpartition("/")
    source = f"{folder}{slash}{{{file_name}}}" if path.is_file() else path.uri
    return _convert_timestamps(
        reader.parquet(source).filter(has_required_columns), encodings, zone
    )


def _group_files_by_timestamp_encodings(
    path: SharedPath, columns: Mapping[str, str]
) -> dict[TimestampEncodings, list]:
    file_groups = defaultdict(list)
    for file, _ in path.data_files():
        file_groups[_detect_timestamp_encodings(file, columns)].append(file.uri)
    return file_groups


def _detect_timestamp_encodings(
    file: SharedPath, columns: Mapping[str, str]
) -> TimestampEncodings:
    """Check a file for required columns and return its timestamp encodings that need conversion."""
    parquet_types = file.parquet_columns()
    if parquet_types is None:
        raise InputError(f"{file.uri} is not a Parquet file")
    partition_columns = re.findall(r"/(\w+)=", file.uri)
    require_columns([*parquet_types, *partition_columns], columns, file.uri)
    timestamp_types = {
        name: dtype
        for name, dtype in parquet_types.items()
        if columns.get(name) == "timestamp_ntz"
    }
    return frozenset(
        (name, dtype if dtype in _READ_TYPES else _INSTANT)
        for name, dtype in timestamp_types.items()
        if dtype in (_NANOS, "INT96") or re.fullmatch(r"TIMESTAMP\(\w+,true\)", dtype)
    )


def _schema(
    columns: Mapping[str, str], encodings: Iterable[tuple[str, str]]
) -> StructType:
    return StructType.fromDDL(
        to_ddl(
            {**columns, **{name: _READ_TYPES[encoding] for name, encoding in encodings}}
        )
    )


def _convert_timestamps(
    df: DataFrame, encodings: TimestampEncodings, zone: str
) -> DataFrame:
    def convert(column: Column, encoding: str) -> Column:
        if encoding == _INSTANT:
            return to_local_time(column, zone)
        micros = F.call_function(
            "div", column - F.pmod(column, F.lit(1000)), F.lit(1000)
        )
        if encoding == _NANOS_UTC:
            return to_local_time(F.timestamp_micros(micros), zone)
        return from_epoch_micros(micros)

    return df.withColumns(
        {name: convert(F.col(name), encoding) for name, encoding in encodings}
    )
