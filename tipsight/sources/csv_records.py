"""Parallel record boundary detection for large CSV files with multiline quoted fields.

Spark can split such a file into lines but not into records. Embedded quotes are escaped by
doubling, so a line with an odd quote count (a *toggle*) flips the quoting state. A line starts
inside a quoted field if and only if an odd number of toggles precede it. Toggles are counted per
split, and a prefix sum over the preceding splits gives each split's initial state. A multiline
record starts at one toggle and ends at the next. Only lines of multiline records are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_MIN_PARTITIONS_SETTING = "spark.sql.files.minPartitionNum"
_FIELD_PATTERN = r'(?:"(?:[^"\uFFFF]++|"")*+"|[^",\r\uFFFF]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\r?\z"


def detect_multiline_files(
    spark: SparkSession, files: Sequence[str]
) -> dict[str, bool]:
    """Map each file that has a line ending inside quotes to whether Spark splits the file."""
    toggles_df = spark.read.text(list(files)).filter(
        _has_odd_quote_count(F.col("value"))
    )
    is_split = F.col("_metadata.file_block_length") < F.col("_metadata.file_size")
    return dict(
        toggles_df.select(_normalise_file_path("_metadata.file_path"), is_split)
        .distinct()
        .collect()
    )


def read_lines_by_split(spark: SparkSession, files: Sequence[str]) -> DataFrame:
    """Read lines in file order as `text`, with their file `path` and `split` start offset."""
    # Pin the minimum partition count: the lines are scanned several times, and split boundaries
    # must stay the same even if executors are added or removed.
    pinned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    if not pinned_session.conf.get(_MIN_PARTITIONS_SETTING, None):
        pinned_session.conf.set(
            _MIN_PARTITIONS_SETTING, spark.sparkContext.defaultParallelism
        )
    return DataFrame(
        pinned_session.read.text(list(files), lineSep="\n")._jdf, spark
    ).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("split"),
        F.col("value").alias("text"),
        _has_odd_quote_count(F.col("value")).alias("is_toggle"),
    )


def summarise_splits(lines_df: DataFrame) -> DataFrame:
    """Return each split's `file`, `file_number` and toggle count of prior splits (`carried`)."""
    split_counts_df = lines_df.groupBy("path", "split").agg(
        F.count_if("is_toggle").alias("toggles")
    )
    cumulative_toggles = F.sum("toggles").over(
        Window.partitionBy("path").orderBy("split")
    )
    return split_counts_df.select(
        "path",
        "split",
        _normalise_file_path("path").alias("file"),
        F.dense_rank().over(Window.orderBy("path")).alias("file_number"),
        (cumulative_toggles - F.col("toggles")).alias("carried"),
    )


def find_irregular_files(
    lines_df: DataFrame, splits_df: DataFrame, is_header: Column
) -> list[str]:
    """Return files that do not start with the header or have bad quoting, such as a stray quote.

    Files containing U+FFFF are also returned, because `from_csv` treats it as a line terminator.
    """
    needs_validation = F.col("is_toggle") | F.col("text").rlike(r"\r(?!\z)|\uFFFF")
    candidates_df = _add_line_positions(lines_df.filter(needs_validation), splits_df)
    starts_in_quotes = F.col("toggles_before") % 2 == 1
    ends_in_quotes = starts_in_quotes != F.col("is_toggle")
    balanced_text = F.concat_ws(
        "", F.when(starts_in_quotes, '"'), "text", F.when(ends_in_quotes, '"')
    )
    first_lines_df = _add_line_positions(
        lines_df.filter("split = 0"), splits_df
    ).filter("line = 0")
    invalid_lines_df = candidates_df.filter(
        ~balanced_text.rlike(_RECORD_PATTERN)
    ).union(first_lines_df.filter(~is_header))
    invalid_files_df = splits_df.join(
        invalid_lines_df.select("file_number").distinct(), "file_number"
    )
    return [row.file for row in invalid_files_df.select("file").distinct().collect()]


def extract_data_records(lines_df: DataFrame, splits_df: DataFrame) -> DataFrame:
    """Return the `text` of every record in the splits, skipping headers and blank lines."""
    positioned_df = _add_line_positions(lines_df, splits_df).filter(
        "split > 0 OR line > 0"
    )
    is_single_line = (F.col("toggles_before") % 2 == 0) & ~F.col("is_toggle")
    sorted_lines = F.sort_array(F.collect_list(F.struct("split", "line", "text")))[
        "text"
    ]
    multiline_df = (
        positioned_df.filter(~is_single_line)
        .groupBy("file_number", F.shiftright("toggles_before", 1))
        .agg(F.array_join(sorted_lines, "\n").alias("text"))
    )
    records_df = (
        positioned_df.filter(is_single_line)
        .select("text")
        .union(multiline_df.select("text"))
    )
    return records_df.withColumn("text", F.rtrim("text", F.lit("\r"))).filter(
        "text != ''"
    )


def _normalise_file_path(path_col: str) -> Column:
    """Decode the URI escapes in a file path column to match Hadoop's path format."""
    return F.url_decode(F.replace(path_col, F.lit("+"), F.lit("%2B")))


def _has_odd_quote_count(line: Column) -> Column:
    return (F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))) % 2 == 1


def _add_line_positions(lines_df: DataFrame, splits_df: DataFrame) -> DataFrame:
    """Add `line` (index within the split) and `toggles_before` (preceding toggles in the file).

    A task reads each split sequentially, so both are computed in a single pass.
    """
    split_lookup_df = F.broadcast(
        splits_df.select("path", "split", "file_number", "carried")
    )
    output_schema = (
        "file_number int, split bigint, text string, is_toggle boolean, "
        "line bigint, toggles_before bigint"
    )
    return (
        lines_df.join(split_lookup_df, ["path", "split"])
        .drop("path")
        .mapInArrow(_add_running_counts, output_schema)
    )


def _add_running_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current_key = None
    line_offset = 0
    toggle_count = 0
    for batch in batches:
        file_numbers = batch["file_number"].to_numpy()
        split_offsets = batch["split"].to_numpy()
        chunk_starts = np.flatnonzero(
            np.diff(file_numbers, prepend=-1) | np.diff(split_offsets, prepend=-1)
        )
        for start, stop in zip(chunk_starts, [*chunk_starts[1:], len(batch)]):
            chunk = batch[start:stop]
            split_key = (file_numbers[start], split_offsets[start])
            if split_key != current_key:
                current_key = split_key
                line_offset = 0
                toggle_count = chunk["carried"][0].as_py()
            is_toggle = chunk["is_toggle"].to_numpy(zero_copy_only=False)
            yield (
                chunk.select(["file_number", "split", "text", "is_toggle"])
                .append_column("line", pa.array(line_offset + np.arange(len(chunk))))
                .append_column(
                    "toggles_before",
                    pa.array(toggle_count + is_toggle.cumsum() - is_toggle),
                )
            )
            line_offset = line_offset + len(chunk)
            toggle_count = toggle_count + is_toggle.sum()
