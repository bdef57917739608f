"""Helpers for running Python UDFs on Arrow batches of bounded size."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

SLICE_BYTES = 1 << 20

Model = TypeVar("Model")


def map_slices(
    column: Column,
    func: Callable[[pa.Array], pa.Array],
    return_type: pa.DataType,
    max_rows: int = 1 << 16,
) -> Column:
    """Apply a function to a column in slices of about 1 MiB. Individual values are never split.

    Words, features and tokens use many times the memory of their source text, so without slicing,
    worker memory usage would depend on the session's Arrow batch size.
    """

    def apply_in_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows_per_slice = max(
                1, min(len(batch) * SLICE_BYTES // max(batch.nbytes, 1), max_rows)
            )
            for start in range(0, len(batch), rows_per_slice):
                yield func(batch.slice(start, rows_per_slice))

    return F.arrow_udf(apply_in_slices, from_arrow_type(return_type))(column)


def decoded(texts: pa.Array) -> list[str]:
    """Decode UTF-8 values to strings, replacing invalid bytes with U+FFFD."""
    return [text.decode(errors="replace") for text in texts.to_pylist()]


def share(spark: SparkSession, model: Model) -> Broadcast[Model]:
    """Broadcast a model of bounded size.

    Its class is pickled by value, so executors do not need this package installed.
    """
    return spark.sparkContext.broadcast(_PickleByValue(model))


@dataclass
class _PickleByValue:
    model: Any

    def __reduce__(self) -> tuple[Callable[[bytes], Any], tuple[bytes]]:
        return pickle.loads, (cloudpickle.dumps(self.model),)
