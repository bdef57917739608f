"""Read and write CSV in the spreadsheet and pandas dialect: UTF-8, header, doubled inner quotes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tipsight.errors import InputError
from tipsight.functions.parsing import parse_id, parse_tip
from tipsight.operators.frames import union_all
from tipsight.sources import csv_records
from tipsight.sources.schemas import require_columns
from tipsight.sources.storage import Materialiser, SharedPath, Workspace, materialize

INDEX_COLUMN = "row_index"
# Header names that exports use for an unnamed index column.
INDEX_HEADERS = ("", "Unnamed: 0")

MAX_UNCOMPRESSED_ROWS_SETTING = "spark.tipsight.maxPlainCsvRows"
DEFAULT_MAX_UNCOMPRESSED_ROWS = 2_000_000

_GZIP_OPTIONS = {"compression": "gzip", "maxRecordsPerFile": 500_000}
_DIALECT_OPTIONS = {
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
}


def write_csv(df: DataFrame, location: str, row_count: int = 0) -> None:
    """Write `df` as CSV, overwriting the folder at `location`.

    Every part file has a header, and file name order preserves the order of a sorted DataFrame. If
    `row_count` exceeds the configured limit, the part files are gzipped and kept small enough for a
    single task to read each.
    """
    max_uncompressed_rows = int(
        df.sparkSession.conf.get(
            MAX_UNCOMPRESSED_ROWS_SETTING, str(DEFAULT_MAX_UNCOMPRESSED_ROWS)
        )
    )
    df.write.options(
        **_DIALECT_OPTIONS,
        **(_GZIP_OPTIONS if row_count > max_uncompressed_rows else {}),
        header=True,
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
    ).csv(location, mode="overwrite")


def read_csv(
    spark: SparkSession,
    location: str,
    column_types: Mapping[str, str],
    materialiser: Materialiser = materialize,
) -> DataFrame:
    """Read the given columns by header name, cast them to their types and materialise the result.

    Other columns are dropped, and an unnamed index is exposed as `row_index`. Only empty fields are
    null. The read fails on malformed records, values that cannot be cast, or headers that differ
    between files. Large files are parsed in parallel, even with multiline quoted fields, unless
    they are gzipped or have stray quotes.
    """
    file_sizes = {
        file.uri: size for file, size in SharedPath(spark, location).data_files()
    }
    headers = _read_header(spark, min(file_sizes)) if file_sizes else []
    if not headers:
        raise InputError(f"No header in {location}")
    column_names = [
        INDEX_COLUMN if header in INDEX_HEADERS else header for header in headers
    ]
    require_columns(column_names, column_types, location)

    with Workspace(spark) as workspace:
        raw_df = union_all(_parse_files(spark, file_sizes, headers, workspace))
        typed_columns = [
            _cast_column(raw_df[column_names.index(name)], name, data_type)
            for name, data_type in column_types.items()
        ]
        return materialiser(raw_df.select(typed_columns))


def _read_header(spark: SparkSession, file: str) -> list[str]:
    header_row = (
        spark.read.options(**_DIALECT_OPTIONS, multiLine=True).csv(file).first()
    )
    return [(header or "").removeprefix("\ufeff") for header in header_row or []]


def _parse_files(
    spark: SparkSession,
    file_sizes: Mapping[str, int],
    headers: Sequence[str],
    workspace: Workspace,
) -> list[DataFrame]:
    """Parse records into string columns, using the cheapest safe read strategy for each file."""
    field_names = [f"field_{index}" for index in range(len(headers))]
    sql_conf = spark._jsparkSession.sessionState().conf()
    min_split_bytes = min(
        sql_conf.filesMaxPartitionBytes(), sql_conf.filesOpenCostInBytes()
    )
    large_files = [file for file, size in file_sizes.items() if size > min_split_bytes]
    multiline_files = (
        csv_records.detect_multiline_files(spark, large_files) if large_files else {}
    )
    single_line_files = [file for file in large_files if file not in multiline_files]
    split_multiline_files = [
        file for file, is_split in multiline_files.items() if is_split
    ]

    parsed_dfs = []
    if split_multiline_files:
        lines = csv_records.read_lines_by_split(spark, split_multiline_files)
        splits = workspace.materialize(csv_records.summarise_splits(lines))
        schema = ", ".join(f"{name} string" for name in field_names)
        expected_header = F.struct(
            *(F.lit(header or None).cast("string") for header in headers)
        )
        is_header = (
            F.from_csv(F.rtrim("text", F.lit("\r")), schema, _DIALECT_OPTIONS)
            == expected_header
        )
        irregular_files = csv_records.find_irregular_files(lines, splits, is_header)
        split_multiline_files = [
            file for file in split_multiline_files if file not in irregular_files
        ]
        records = csv_records.extract_data_records(
            lines, splits.where(~F.col("file").isin(irregular_files))
        )
        values = F.from_csv("text", schema, _DIALECT_OPTIONS | {"mode": "FAILFAST"})
        parsed_dfs.append(records.select(F.inline(F.array(values))))

    string_schema = StructType(
        [StructField(header, StringType()) for header in headers]
    )
    unsplit_files = sorted(
        file_sizes.keys() - {*single_line_files, *split_multiline_files}
    )
    for files, multi_line in ((single_line_files, False), (unsplit_files, True)):
        if files:
            reader = spark.read.options(
                **_DIALECT_OPTIONS, enforceSchema=False, mode="FAILFAST"
            )
            records = reader.csv(
                files, string_schema, header=True, multiLine=multi_line
            )
            parsed_dfs.append(records.toDF(*field_names))
    return parsed_dfs


def _cast_column(raw_value: Column, name: str, data_type: str) -> Column:
    value = raw_value.try_cast(data_type)
    if data_type == "bigint":
        value = F.coalesce(value, parse_id(raw_value))
    elif data_type == "boolean":
        value = parse_tip(raw_value) == 1
    cast_error = F.raise_error(
        F.concat(F.lit(f"Cannot read {name} as {data_type}: "), raw_value)
    )
    return F.when(raw_value.isNotNull(), F.coalesce(value, cast_error)).alias(name)
