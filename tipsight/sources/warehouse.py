"""Parquet catalog tables with primary and foreign key metadata, in a dedicated database."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tipsight.sources.schemas import to_ddl
from tipsight.sources.storage import SharedPath

# Parquet tables cannot enforce constraints, so keys are stored as table properties and audited.
_PRIMARY_KEY_PROPERTY = "tipsight.primary_key"
_FOREIGN_KEYS_PROPERTY = "tipsight.foreign_keys"

_UNFINISHED = "unfinished"
_FINISHED = "finished"


@dataclass(frozen=True)
class TableDefinition:
    """A table's schema, its primary key, and the parent table of each foreign key."""

    name: str
    columns: Mapping[str, str]
    primary_key: tuple[str, ...]
    foreign_keys: Mapping[str, str] = field(default_factory=dict)


class Warehouse:
    """Manages the catalog tables stored under one root location.

    Load status is recorded in marker files alongside the data, so a restarted job can recover the
    tables and detect partial loads even if the catalog does not persist across sessions.
    """

    def __init__(self, spark: SparkSession, location: str, database: str | None = None):
        self._spark = spark
        self._root = SharedPath(spark, location).qualified()
        digest = hashlib.sha256(self._root.uri.encode()).hexdigest()
        self.database = database or f"tipsight_{digest[:16]}"
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(self.database)} "
            f"LOCATION {_quote_literal(self._root.uri)}"
        )

    def table(self, name: str) -> DataFrame:
        """Return a table as a DataFrame."""
        return self._spark.table(self._qualified(name))

    def definition(self, name: str) -> TableDefinition:
        """Read a table's schema and keys from the catalog."""
        properties_df = self._spark.sql(f"SHOW TBLPROPERTIES {self._qualified(name)}")
        properties = dict(properties_df.collect())
        return TableDefinition(
            name,
            dict(self.table(name).dtypes),
            tuple(json.loads(properties.get(_PRIMARY_KEY_PROPERTY, "[]"))),
            json.loads(properties.get(_FOREIGN_KEYS_PROPERTY, "{}")),
        )

    def create_missing(self, tables: Iterable[TableDefinition]) -> None:
        """Create any tables missing from the catalog, leaving existing tables unchanged."""
        for table in tables:
            folder = self._root / table.name
            folder.make_folder()
            self._spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self._qualified(table.name)} ({to_ddl(table.columns)}) "
                f"USING parquet LOCATION {_quote_literal(folder.uri)} TBLPROPERTIES ("
                f"'{_PRIMARY_KEY_PROPERTY}' = {_quote_literal(json.dumps(table.primary_key))}, "
                f"'{_FOREIGN_KEYS_PROPERTY}' = {_quote_literal(json.dumps(dict(table.foreign_keys)))})"
            )

    def recreate(self, tables: Iterable[TableDefinition]) -> None:
        """Drop the tables and recreate them empty."""
        tables = list(tables)
        for table in tables:
            self._state(table.name).write_note(_UNFINISHED)
        for table in tables:
            self._spark.sql(f"DROP TABLE IF EXISTS {self._qualified(table.name)}")
            self.create_missing([table])
            self._empty(table.name)

    def needs_load(self, name: str) -> bool:
        """Return whether a table is empty or its last load was interrupted."""
        if self._state(name).read_note() not in (None, _FINISHED):
            return True
        self._spark.catalog.refreshTable(self._qualified(name))
        return self.table(name).isEmpty()

    def load(self, name: str, df: DataFrame) -> None:
        """Truncate and load a table, marking it as loaded only after the write completes."""
        self._state(name).write_note(_UNFINISHED)
        self._empty(name)
        self.append(name, df)
        self._state(name).write_note(_FINISHED)

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to a table, matching columns by name."""
        df.write.saveAsTable(self._qualified(name), format="parquet", mode="append")

    def _empty(self, name: str) -> None:
        existing_df = self.table(name)
        if existing_df.inputFiles():
            empty_df = self._spark.createDataFrame([], existing_df.schema)
            empty_df.write.insertInto(self._qualified(name), overwrite=True)

    def _state(self, name: str) -> SharedPath:
        return self._root / "_loads" / name

    def _qualified(self, name: str) -> str:
        return f"{_quote_identifier(self.database)}.{_quote_identifier(name)}"


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
