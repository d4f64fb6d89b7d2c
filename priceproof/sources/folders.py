"""Folder operations on Spark's configured file system, and shared scratch space."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

SUCCESS_MARKER = "_SUCCESS"


class Folder:
    """A path on a local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def _locate(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def uri(self) -> str:
        """Return the fully qualified URI, which any executor can resolve."""
        fs, path = self._locate()
        return fs.makeQualified(path).toUri().toASCIIString()

    def qualified(self) -> str:
        """Return the fully qualified path without percent-encoding, as Spark's file sources report it."""
        fs, path = self._locate()
        return fs.makeQualified(path).toString()

    def exists(self) -> bool:
        fs, path = self._locate()
        return fs.exists(path)

    def is_file(self) -> bool:
        fs, path = self._locate()
        return fs.getFileStatus(path).isFile()

    def names(self) -> list[str]:
        """Return the sorted names of the direct children, or an empty list if the folder does not exist."""
        fs, path = self._locate()
        return (
            sorted(entry.getPath().getName() for entry in fs.listStatus(path))
            if fs.exists(path)
            else []
        )

    def size(self) -> int:
        """Return the total size in bytes of all files at or below the path."""
        fs, path = self._locate()
        return fs.getContentSummary(path).getLength()

    def is_complete(self) -> bool:
        """Return whether the job that wrote this folder committed."""
        return (self / SUCCESS_MARKER).exists()

    def mark_complete(self) -> None:
        fs, path = (self / SUCCESS_MARKER)._locate()
        fs.create(path).close()


class TempFolderRegistry:
    """Tracks the folders created by this run. Only registered folders are ever deleted."""

    def __init__(self):
        self._folders: dict[str, Folder] = {}

    def add(self, folder: Folder) -> None:
        self._folders[folder.path] = folder

    def discard(self, folder: Folder) -> None:
        if folder.path in self._folders:
            fs, path = folder._locate()
            fs.delete(path, True)
            del self._folders[folder.path]

    def discard_all(self) -> None:
        for folder in list(self._folders.values()):
            self.discard(folder)


_SCRATCH_SCOPE: ContextVar[TempFolderRegistry | None] = ContextVar(
    "scratch_scope", default=None
)


def new_scratch_folder(spark: SparkSession) -> Folder:
    """A new folder inside the shared one that ``spark.checkpoint.dir`` names."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not is_local_mode(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="priceproof-"))
        root = context.getCheckpointDir()
    return Folder(spark, root) / f"priceproof-{uuid.uuid4().hex}"


def create_temp_folder(spark: SparkSession, parent: Folder | None = None) -> Folder:
    """Create a folder, in scratch space by default, that is deleted when the application or ``scratch_scope`` exits."""
    folder = parent / uuid.uuid4().hex if parent else new_scratch_folder(spark)
    fs, path = folder._locate()
    fs.mkdirs(path)
    if registry := _SCRATCH_SCOPE.get():
        registry.add(folder)
    else:
        fs.deleteOnExit(path)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete this thread's temp folders from the block on exit, so they do not accumulate in long-running streams."""
    registry = TempFolderRegistry()
    token = _SCRATCH_SCOPE.set(registry)
    try:
        yield
    finally:
        _SCRATCH_SCOPE.reset(token)
        registry.discard_all()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage by writing to shared storage that survives executor loss.

    Each call writes to its own folder from ``create_temp_folder``.
    """
    folder = create_temp_folder(rows.sparkSession)
    rows.write.parquet(folder.path, mode="append")
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize a DataFrame and compute aggregate metrics in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return materialized_df, observation.get
