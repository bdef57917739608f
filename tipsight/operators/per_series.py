"""Apply a pandas function to many small, pre-aggregated series in parallel."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tipsight.session import get_shuffle_partitions
from tipsight.sources.schemas import to_ddl


def apply_per_series(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pd.DataFrame], pd.DataFrame],
    output_columns: Mapping[str, str],
) -> DataFrame:
    """Apply `func` to each series in parallel and return the keys followed by `output_columns`.

    Each series is passed in full and unsorted. It must be pre-aggregated to periods or cells, so
    that its length depends on the calendar or the model rather than the number of orders.
    """
    key_types = {key: df.schema[key].dataType.simpleString() for key in keys}
    schema = StructType.fromDDL(to_ddl({**key_types, **output_columns}))
    arrow_schema = to_arrow_schema(schema)

    # `applyInPandas` would cast timestamps to nanoseconds, which overflow on dates like 9999-12-31.
    def apply_to_group(key_values, table):
        key_columns = {key: value.as_py() for key, value in zip(keys, key_values)}
        result = func(table.to_pandas()).assign(**key_columns)
        return pa.Table.from_pandas(result, arrow_schema, preserve_index=False)

    if keys:
        # Series are small but slow to fit. An explicit partition count prevents AQE coalescing.
        df = df.repartition(get_shuffle_partitions(df.sparkSession), *keys)
    return df.groupBy(*keys).applyInArrow(apply_to_group, schema)
