"""Arrow-based Python UDF helpers for logic that has no built-in Spark expression."""

from collections.abc import Callable, Iterable, Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

# Parsed documents are many times larger as Python objects, so limit how many are in memory at once.
_MAX_BUFFERED_ROWS = 256
_OUTPUT_BATCH_ROWS = 2048

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 1 << 20


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Limit Arrow batches sent to Python to about 1 MB and return ``df`` unchanged. Values are never split.

    By default Spark sends up to 10,000 rows or 64 MB, which a worker holds in memory along with the parsed results.
    The limit can only be set for the whole session. An existing setting is not overridden.
    """
    conf = df.sparkSession.conf
    if conf.get(BATCH_BYTES_SETTING, None) is None:
        conf.set(BATCH_BYTES_SETTING, str(_BATCH_BYTES))
    return df


def per_value(func: Callable, return_type: str) -> Callable[..., Column]:
    """Wrap a function of plain Python values as a scalar Arrow UDF."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*columns: pa.Array) -> pa.Array:
        results = [pa.array([], arrow_type)]
        for start in range(0, len(columns[0]), _MAX_BUFFERED_ROWS):
            args = (
                column.slice(start, _MAX_BUFFERED_ROWS).to_pylist()
                for column in columns
            )
            results.append(pa.array(list(map(func, *args)), arrow_type))
        return pa.concat_arrays(results)

    apply.__name__ = getattr(func, "__name__", "per_value")
    return arrow_udf(apply, spark_type)


def flat_map_column(
    df: DataFrame, col_name: str, func: Callable[..., Iterable[dict]], schema: str
) -> DataFrame:
    """Replace ``col_name`` with the rows that ``func`` yields for each value, keeping the other columns.

    Output is streamed in small batches while ``func`` is still running, so one value can yield any number of rows.
    A UDTF in a lateral join would buffer all rows of a call first.
    """
    added_schema = StructType.fromDDL(schema)
    output_schema = StructType([*df.drop(col_name).schema, *added_schema])
    added_arrow_schema = to_arrow_schema(added_schema)
    output_names = output_schema.names

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_rows = (
                (index, row)
                for index, value in enumerate(batch[col_name])
                for row in func(value.as_py())
            )
            for chunk in batched(indexed_rows, _OUTPUT_BATCH_ROWS):
                input_indices, new_rows = zip(*chunk)
                passthrough = (
                    column.take(pa.array(input_indices))
                    for column in batch.drop_columns([col_name]).columns
                )
                yield pa.record_batch(
                    [
                        *passthrough,
                        *pa.RecordBatch.from_pylist(
                            new_rows, added_arrow_schema
                        ).columns,
                    ],
                    output_names,
                )

    return limit_arrow_batch_size(df).mapInArrow(apply, output_schema)
