"""A table of current files whose upsert cost is roughly proportional to the files being replaced."""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    desc,
    expr,
    isnull,
    length,
    lit,
    md5,
    pmod,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from priceproof.operators.relational import skew_join, materialize_for_join
from priceproof.sources.folders import (
    Folder,
    TempFolderRegistry,
    materialize,
    materialize_with_metrics,
    scratch_scope,
)
from priceproof.sources.merged_table import VERSION_COLUMN, MergeOnReadTable

# Flag column that lets a merge function distinguish incoming rows from stored ones.
IS_NEW = "is_new"

MAX_STALE_RATIO = 0.25
TARGET_PARTITION_BYTES = 256 << 20

# A retried upsert writes the same file again, so both IDs are needed to identify one physical copy.
_VERSION_KEY = ["entry_id", "upsert_id"]
_LOCATION_SCHEMA = "entry_id STRING, upsert_id STRING, stored_bytes BIGINT, shelf INT"


class FileStore:
    """A metadata ``index`` of the current files, with their ``content`` in Parquet partitioned by ``shelf``.

    ``merge`` receives stored and new rows without content and returns the current ones. It must keep at least one
    row per ``key``. A key never changes partition, and new keys fill partitions of about ``shelf_bytes``.

    An upsert appends the new files that ``merge`` keeps and then commits the index, so an interruption leaves each
    key with either all its old files or all its new ones. A partition is compacted once its ratio of stale bytes
    exceeds ``max_waste``; with 0, every upsert removes the bytes it supersedes. Compaction uses a write-ahead
    journal, which the next run replays if needed.
    """

    def __init__(
        self,
        folder: Folder,
        schema: StructType,
        key: Sequence[str],
        merge: Callable[[DataFrame], DataFrame],
        max_waste: float = MAX_STALE_RATIO,
        shelf_bytes: int = TARGET_PARTITION_BYTES,
    ):
        self.schema = schema
        self.key = list(key)
        self.max_waste = max_waste
        self.shelf_bytes = shelf_bytes
        self._merge = merge
        self._shelves = folder / "shelves"
        self._journal = folder / "journal"
        self._described_by = [name for name in schema.names if name != "content"]
        self._shelf_schema = StructType(
            [*schema, *StructType.fromDDL(_LOCATION_SCHEMA)]
        )
        index_schema = StructType(
            [field for field in self._shelf_schema if field.name != "content"]
        )
        self._index = MergeOnReadTable(
            folder / "index", index_schema, self._newest_entries
        )
        if self._has_pending_journal():
            self._copy_journal()

    def entries(self) -> DataFrame:
        """Return the metadata of the current files without reading any content partitions."""
        return self._index.read().select(*self._described_by)

    def files(self, condition: Column | str = "true") -> DataFrame:
        """Return current files, with content, whose metadata matches ``condition``. Reads only their partitions."""
        return self._fetch(self._index.read().filter(condition)).select(
            *self.schema.names
        )

    def upsert(self, files_df: DataFrame) -> None:
        """Upsert deduplicated files, skipping those that are already stored or are dropped by ``merge``."""
        incoming_df = files_df.select(
            *self.schema.names,
            md5(to_json(struct(*self._described_by), {"timeZone": "UTC"})).alias(
                "entry_id"
            ),
            lit(uuid.uuid4().hex).alias("upsert_id"),
            # Add one byte because even an empty file occupies a row.
            (zeroifnull(length("content")).cast("long") + 1).alias("stored_bytes"),
        )
        with scratch_scope():
            current_df = self._placed(materialize(incoming_df.drop("content")))
            inserts_df, metrics = materialize_for_join(
                current_df.filter(IS_NEW).select("entry_id", "shelf"), n=count("*")
            )
            if metrics["n"]:
                partitioned_df = incoming_df.join(inserts_df, "entry_id").hint(
                    "rebalance", "shelf"
                )
                partitioned_df.write.parquet(
                    self._shelves.path, mode="append", partitionBy="shelf"
                )
                changed_keys_df = current_df.filter(IS_NEW).select(*self.key).distinct()
                self._index.upsert(
                    skew_join(current_df, changed_keys_df, self.key, "left_semi")
                )
            self._rewrite(self._wasteful(_list_partitions(current_df)))

    def _placed(self, incoming_df: DataFrame) -> DataFrame:
        """Return the merged entries for the incoming keys, each assigned to a ``shelf`` partition."""
        stored_df = skew_join(
            self._index.read(),
            incoming_df.select(*self.key).distinct(),
            self.key,
            "left_semi",
        )
        stored_df = materialize(stored_df).withColumn(IS_NEW, lit(False))
        new_df = incoming_df.join(
            stored_df.select("entry_id"), "entry_id", "left_anti"
        ).withColumn(IS_NEW, lit(True))
        merged_df = self._merge(new_df.unionByName(stored_df.drop("shelf")))
        current_df, metrics = materialize_with_metrics(
            skew_join(
                merged_df,
                stored_df.select(*self.key, "shelf").distinct(),
                self.key,
                "left",
            ),
            unplaced_bytes=F.sum(when(isnull("shelf"), col("stored_bytes"))),
        )
        if not metrics["unplaced_bytes"]:
            return current_df
        return current_df.withColumn(
            "shelf", coalesce("shelf", self._free_shelf(metrics["unplaced_bytes"]))
        )

    def _free_shelf(self, n_bytes: int) -> Column:
        """Assign new keys to the last partition if their total ``n_bytes`` fit, or hash them across new partitions."""
        last_partition = (
            _sum_bytes_by_partition(self._index.read(), "used")
            .orderBy(desc("shelf"))
            .first()
        )
        if last_partition and last_partition["used"] + n_bytes <= self.shelf_bytes:
            return lit(last_partition["shelf"])
        hash_bucket = pmod(
            xxhash64(*self.key), lit(n_bytes // self.shelf_bytes + 1)
        ).cast("int")
        return hash_bucket + (last_partition["shelf"] + 1 if last_partition else 0)

    def _newest_entries(self, entries_df: DataFrame) -> DataFrame:
        latest_versions_df = entries_df.groupBy(*self.key).agg(
            F.max(VERSION_COLUMN).alias(VERSION_COLUMN)
        )
        return skew_join(
            entries_df, latest_versions_df, [*self.key, VERSION_COLUMN], "left_semi"
        )

    def _wasteful(self, partition_ids: list[int]) -> list[int]:
        sizes_df = _sum_bytes_by_partition(self._open(partition_ids), "held").join(
            _sum_bytes_by_partition(self._index.read(), "used"), "shelf"
        )
        return _list_partitions(
            sizes_df.filter(expr("held - used") > col("held") * self.max_waste)
        )

    def _rewrite(self, partition_ids: list[int]) -> None:
        if not partition_ids:
            return
        observation = Observation()
        registry = TempFolderRegistry()
        current_df = self._fetch(
            self._index.read().filter(col("shelf").isin(partition_ids))
        )
        current_df.observe(observation, count("*").alias("n")).write.parquet(
            self._journal.path, mode="overwrite"
        )
        registry.add(self._journal)
        (self._journal / self._seal(observation.get["n"])).mark_complete()
        self._copy_journal()
        registry.discard(self._journal)

    def _seal(self, n_rows: int) -> str:
        """Return the journal's commit marker name, valid only while the journal is complete and the index unchanged."""
        return f"_index-{self._index.version}-rows-{n_rows}"

    def _has_pending_journal(self) -> bool:
        return (
            self._journal.exists()
            and (self._journal / self._seal(self._read_journal().count())).exists()
        )

    def _read_journal(self) -> DataFrame:
        return self._journal.spark.read.schema(self._shelf_schema).parquet(
            self._journal.path
        )

    def _copy_journal(self) -> None:
        journal_df = self._read_journal().hint("rebalance", "shelf")
        journal_df.write.save(
            self._shelves.path,
            "parquet",
            "overwrite",
            "shelf",
            partitionOverwriteMode="dynamic",
        )

    def _fetch(self, entries_df: DataFrame) -> DataFrame:
        lookup_df, _ = materialize_for_join(entries_df.select(*_VERSION_KEY, "shelf"))
        return self._open(_list_partitions(entries_df)).join(
            lookup_df, _VERSION_KEY, "left_semi"
        )

    def _open(self, partition_ids: list[int]) -> DataFrame:
        spark = self._shelves.spark
        if not partition_ids:
            return spark.createDataFrame([], self._shelf_schema)
        paths = (
            (self._shelves / f"shelf={partition_id}").path
            for partition_id in partition_ids
        )
        return (
            spark.read.schema(self._shelf_schema)
            .option("basePath", self._shelves.path)
            .parquet(*paths)
        )


def _list_partitions(df: DataFrame) -> list[int]:
    """Collect the distinct partition IDs. There is one per folder, and Spark lists those on the driver anyway."""
    return df.agg(collect_set("shelf")).first()[0]


def _sum_bytes_by_partition(df: DataFrame, output_column: str) -> DataFrame:
    return df.groupBy("shelf").agg(F.sum("stored_bytes").alias(output_column))
