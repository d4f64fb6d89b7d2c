"""Write a job's tables and quarantined rows to its output folder."""

import copy
import datetime as dt
import logging
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, now
from pyspark.sql.types import StructType

from priceproof.sources.folders import Folder, create_temp_folder

_log = logging.getLogger(__name__)


def filter_accepted(rows: DataFrame) -> DataFrame:
    """Return the rows with no rejection ``reason``, dropping that column."""
    return rows.filter(col("reason").isNull()).drop("reason")


def filter_rejected(rows: DataFrame) -> DataFrame:
    """Return the rows with a rejection ``reason``."""
    return rows.filter(col("reason").isNotNull())


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently so that small ones do not leave the cluster idle."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


def get_date_partition(table: Folder, run_date: dt.date) -> Folder:
    """Return the table's partition folder for a run date."""
    return table / f"run_date={run_date.isoformat()}"


def overwrite_date_partitions(
    rows: DataFrame,
    table: Folder,
    run_dates: Sequence[dt.date],
    file_format: str,
    **options,
) -> None:
    """Overwrite the given ``run_date`` partitions in a single job and mark each as complete."""
    previous_files = {
        run_date: get_date_partition(table, run_date).names() for run_date in run_dates
    }
    rows.write.save(
        table.path,
        file_format,
        "overwrite",
        "run_date",
        partitionOverwriteMode="dynamic",
        **options,
    )
    for run_date in run_dates:
        partition = get_date_partition(table, run_date)
        if partition.names() == previous_files[run_date]:
            # Dynamic partition overwrite skips dates with no rows, so clear those explicitly.
            empty_df = table.spark.createDataFrame(
                [], rows.drop("run_date").schema
            ).limit(0)
            empty_df.write.save(partition.path, file_format, "overwrite", **options)
        partition.mark_complete()


class Output:
    """Writes named Parquet tables under one folder, by default a temporary folder in shared scratch space.

    Operators tag invalid rows with a ``reason`` instead of dropping them. Those rows are written to
    ``<table>/state=quarantined`` and the rest to ``<table>/state=accepted``.

    With ``resume``, tables completed by an earlier attempt are read instead of rewritten.
    """

    def __init__(
        self, spark: SparkSession, path: str | None = None, resume: bool = False
    ):
        self.spark = spark
        self.folder = Folder(spark, path) if path else create_temp_folder(spark)
        self.resume = resume
        # Persistent root for data reused across runs; None if the output is temporary.
        self.lasting_root = self.folder if path else None

    def within(self, name: str, resume: bool = False) -> "Output":
        """Return an ``Output`` scoped to a subfolder."""
        child = copy.copy(self)
        child.folder, child.resume = self.folder / name, self.resume or resume
        return child

    def has(self, name: str) -> bool:
        """Return whether a table has been completely written."""
        return (self.folder / name).is_complete()

    def read(self, name: str, schema: StructType | str) -> DataFrame:
        """Read the columns in ``schema`` from a previously written table."""
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        return (
            self.spark.read.schema(schema)
            .parquet((self.folder / name).path)
            .selectExpr(*schema.names)
        )

    def save(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ) -> DataFrame:
        """Overwrite a table and read it back.

        Use ``sort_by`` instead of partitioning for high-cardinality columns such as the source: readers
        skip data using Parquet statistics, and no data values end up in paths.
        """
        table = self.folder / name
        if not (self.resume and self.has(name)):
            sorted_df = (
                rows.sortWithinPartitions(*partition_by, *sort_by) if sort_by else rows
            )
            sorted_df.write.parquet(
                table.path, mode="overwrite", partitionBy=list(partition_by)
            )
        return self.read(name, rows.schema)

    def split(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ) -> DataFrame:
        """Write accepted and quarantined rows to separate ``state`` partitions in one pass and read both back."""
        with_state_df = rows.withColumn(
            "state", expr("if(reason IS NULL, 'accepted', 'quarantined')")
        )
        return self.save(name, with_state_df, ["state", *partition_by], sort_by)

    def screen(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ) -> DataFrame:
        """Like ``split``, but return only the accepted rows."""
        return (
            self.split(name, rows, partition_by, sort_by)
            .filter("state = 'accepted'")
            .drop("state", "reason")
        )

    def quarantine(self, name: str, rows: DataFrame) -> DataFrame:
        """Write only the rejected rows and read them back."""
        return self.save(f"{name}/state=quarantined", filter_rejected(rows))

    def isolate(
        self, steps: Mapping[str, Callable[[], DataFrame]]
    ) -> dict[str, DataFrame]:
        """Run one step per source type concurrently and return the results of those that succeed.

        Steps that fail on missing or corrupt input are logged and appended to the ``failures`` table.
        """

        def try_step(name: str) -> DataFrame | str:
            try:
                return steps[name]()
            except (FileNotFoundError, PySparkException, Py4JJavaError) as error:
                _log.error(
                    "Reading %s failed; the other sources go on: %s", name, error
                )
                return str(error)

        results = dict(
            zip(
                steps,
                run_concurrently(
                    self.spark, *(partial(try_step, name) for name in steps)
                ),
            )
        )
        if failures := [
            (name, result)
            for name, result in results.items()
            if isinstance(result, str)
        ]:
            failures_df = self.spark.createDataFrame(
                failures, "sources STRING, reason STRING"
            )
            failures_df.withColumn("failed_at", now()).write.parquet(
                (self.folder / "failures").path, mode="append"
            )
        return {
            name: result
            for name, result in results.items()
            if not isinstance(result, str)
        }
