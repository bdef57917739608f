"""Batch and streaming readers for job inputs stored as Parquet or CSV with a header."""

from __future__ import annotations

from collections.abc import Mapping
from contextlib import ExitStack
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipsight.errors import InputError
from tipsight.functions.calendar import to_local_time
from tipsight.sources.csv_files import read_csv
from tipsight.sources.parquet_files import read_parquet, stream_parquet
from tipsight.sources.schemas import INPUT_TABLES, require_columns
from tipsight.sources.storage import SharedPath, Workspace, child


class Inputs:
    """Resolves input locations and lazily loads each input as a typed DataFrame.

    Each input is looked up in `folder` by its default name, unless overridden by keyword, as in
    `Inputs(spark, orders=..., tips=...)`. An override is a path or a DataFrame, such as a catalog
    table or a user cohort. Tips are cast to 1, 0 or null, and timezone-aware timestamps are
    converted to local time in `zone`.

    CSV is parsed once and staged as Parquet. Use a `with` block to clean up the staged data.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        zone: str = "UTC",
        **overrides: str | DataFrame,
    ):
        unknown = sorted(overrides.keys() - INPUT_TABLES.keys())
        if unknown:
            raise TypeError(f"Unknown inputs: {', '.join(unknown)}")
        self.spark = spark
        self._folder = folder
        self._frames = {
            name: source
            for name, source in overrides.items()
            if isinstance(source, DataFrame)
        }
        self._locations = {
            name: overrides[name] for name in overrides.keys() - self._frames.keys()
        }
        self._zone = zone
        self._copies = ExitStack()

    def __enter__(self) -> Inputs:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._copies.close()

    @cached_property
    def orders(self) -> DataFrame:
        """One row per order, with its user ID and order timestamp."""
        return self._read("orders")

    @cached_property
    def lines(self) -> DataFrame:
        """One row per order line, joined with the product catalogue."""
        return self._read("lines")

    @cached_property
    def tips(self) -> DataFrame:
        """Tip labels, at most one per order."""
        return self._read("tips")

    @cached_property
    def template(self) -> DataFrame:
        """The orders to score."""
        return self._read("template")

    @cached_property
    def feed(self) -> DataFrame:
        """Change feed of new and corrected orders."""
        return self._read("feed")

    @cached_property
    def order_texts(self) -> DataFrame:
        """Orders and tips as raw strings."""
        return self._read("order_texts")

    @cached_property
    def line_records(self) -> DataFrame:
        """Order lines as unparsed CSV records."""
        return self._read("line_records")

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Return the input's supplied DataFrame, or stream Parquet files from its location."""
        if name in self._frames:
            return self._read(name)
        path = self.locate(name)
        if _contains_csv(path):
            raise InputError(
                f"Streams read Parquet, but the {name} input is CSV: {path.uri}"
            )
        columns = INPUT_TABLES[name].columns
        return _cast_tip_to_int(
            stream_parquet(path, columns, self._zone, files_per_batch)
        )

    def locate(self, name: str) -> SharedPath:
        """Resolve an input's path, raising `InputError` if it is not found."""
        if name in self._locations:
            candidates = [self._locations[name]]
        elif self._folder is not None:
            stem = child(self._folder, INPUT_TABLES[name].name)
            candidates = [f"{stem}.parquet", f"{stem}.csv", stem]
        else:
            raise InputError(f"No location was given for the {name} input")
        for candidate in candidates:
            path = SharedPath(self.spark, candidate)
            if path.exists():
                return path
        raise InputError(f"The {name} input is missing: {' or '.join(candidates)}")

    def _read(self, name: str) -> DataFrame:
        columns = INPUT_TABLES[name].columns
        if name in self._frames:
            return _conform_to_schema(
                self._frames[name], columns, f"the {name} input", self._zone
            )
        path = self.locate(name)
        if _contains_csv(path):
            workspace = self._copies.enter_context(Workspace(self.spark))
            return _cast_tip_to_int(
                read_csv(self.spark, path.uri, columns, workspace.materialize)
            )
        return _conform_to_schema(
            read_parquet(path, columns, self._zone), columns, path.uri, self._zone
        )


def _conform_to_schema(
    df: DataFrame, columns: Mapping[str, str], source_name: str, zone: str
) -> DataFrame:
    require_columns(df, columns, source_name)
    source_types = dict(df.dtypes)
    # Skip no-op casts, which would prevent Spark from reusing identical shuffle exchanges.
    casts = {
        name: (
            to_local_time(df[name], zone)
            if source_types[name] == "timestamp"
            else F.col(name).cast(dtype)
        )
        for name, dtype in columns.items()
        if source_types[name] != dtype
    }
    return _cast_tip_to_int(df.withColumns(casts).select(*columns))


def _contains_csv(path: SharedPath) -> bool:
    extensions = path.uri.rstrip("/").rpartition("/")[2].lower().split(".")[1:]
    if "parquet" in extensions:
        return False
    return "csv" in extensions or (path / "*.csv*").exists()


def _cast_tip_to_int(df: DataFrame) -> DataFrame:
    return df.withColumn("tip", F.col("tip").cast("int")) if "tip" in df.columns else df
