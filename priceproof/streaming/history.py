"""Table-backed stream history, used instead of streaming state that no watermark could evict."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_set, lit
from pyspark.sql.types import StructType

from priceproof.sources.folders import Folder


class PartitionedHistory:
    """Rows partitioned as ``shelf=<n>/batch_id=<id>``, so a batch lists and reads only the partitions it touches.

    ``shelf`` is an integer partition key. Related rows must share it, and its cardinality per batch must be bounded.
    """

    def __init__(self, folder: Folder, schema: StructType, shelf: Column):
        self._folder, self._shelf = folder, shelf
        self._schema = (
            StructType(list(schema)).add("shelf", "long").add("batch_id", "long")
        )

    def add(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch, overwriting any earlier attempt, and return all rows in its ``shelf`` partitions."""
        keyed_df = df.withColumns({"shelf": self._shelf, "batch_id": lit(batch_id)})
        if not (partitions := keyed_df.agg(collect_set("shelf")).first()[0]):
            return keyed_df
        writer = keyed_df.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(self._folder.path, "overwrite", ["shelf", "batch_id"])
        reader = self._folder.spark.read.schema(self._schema).option(
            "basePath", self._folder.path
        )
        return reader.parquet(
            *((self._folder / f"shelf={partition}").path for partition in partitions)
        )
