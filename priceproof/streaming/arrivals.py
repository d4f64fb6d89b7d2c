"""Helpers to stream an input table from files and process all available micro-batches."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from priceproof.sources.folders import scratch_scope
from priceproof.sources.output import Output
from priceproof.sources.tables import SCHEMAS, get_table_folder

# Minimum micro-batch count and maximum micro-batch size when processing a backlog.
_MIN_BATCHES = 3
_MAX_BATCH_BYTES = 256 << 30

# By default Spark skips files over a week older than the newest one, which can exclude copied files.
_MAX_FILE_AGE = "36500d"

# Small row groups allow one replay file to be split across several tasks.
_REPLAY_GROUP_ROWS = 100_000


def read_table_stream(
    data_dir: str, table: str, output: Output, unused: Sequence[str] = ()
) -> DataFrame:
    """Stream an input table with its declared schema, excluding the ``unused`` columns.

    A directory is streamed in place, so later calls pick up new files. A single-file table is split
    into several replay files, and later calls append any rows added to the source since.
    """
    spark = output.spark
    source = get_table_folder(spark, data_dir, table)
    schema = StructType(
        [
            field
            for field in StructType.fromDDL(SCHEMAS[table])
            if field.name not in unused
        ]
    )
    reader = spark.readStream.schema(schema)
    if not source.is_file():
        batch_bytes = min(source.size() // _MIN_BATCHES + 1, _MAX_BATCH_BYTES)
        return (
            reader.option("maxBytesPerTrigger", batch_bytes)
            .option("maxFileAge", _MAX_FILE_AGE)
            .parquet(source.path)
        )
    replay_dir = output.folder / "replay" / table
    new_df = spark.read.schema(schema).parquet(source.path)
    if replay_dir.exists():
        new_df = new_df.exceptAll(spark.read.schema(schema).parquet(replay_dir.path))
    if (n_new_rows := new_df.count()) or not replay_dir.exists():
        writer = new_df.write.option(
            "maxRecordsPerFile", math.ceil(n_new_rows / _MIN_BATCHES)
        )
        writer.option("parquet.block.row.count.limit", _REPLAY_GROUP_ROWS).parquet(
            replay_dir.path, mode="append"
        )
    n_files = sum(name.endswith(".parquet") for name in replay_dir.names())
    return reader.option("maxFilesPerTrigger", max(n_files // _MIN_BATCHES, 1)).parquet(
        replay_dir.path
    )


def process_available_batches(
    stream_df: DataFrame, output: Output, on_batch: Callable[[DataFrame, int], None]
) -> None:
    """Call ``on_batch(batch_df, batch_id)`` for each micro-batch available since the last checkpoint."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            on_batch(batch_df, batch_id)

    writer = (
        stream_df.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", (output.folder / "checkpoint").path)
        .trigger(availableNow=True)
    )
    writer.start().awaitTermination()
