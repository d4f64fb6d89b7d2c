"""A keyed merge-on-read Parquet table that supports upserts without a full rewrite each time."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from priceproof.sources.folders import Folder, TempFolderRegistry

# Column that gives the merge function the version of the upsert that wrote each row.
VERSION_COLUMN = "table_version"

_SNAPSHOT = "snapshot"
_ROLLUP = "rollup"
_CHANGES = "changes"
_MAX_PENDING_UPSERTS = 16


class MergeOnReadTable:
    """A table read by merging the latest ``<version>-snapshot`` folder with later ``<version>-changes`` folders.

    ``merge`` reduces any set of the table's rows to the current records, and must give the same result
    however the rows were split across upserts. A folder is visible only once Spark has committed it,
    so the last complete version stays readable after an interruption at any point.

    An upsert writes only its own rows. Pending changes are compacted into a new snapshot once they exceed
    the current snapshot's size, which bounds the storage used by superseded rows. Many small upserts are
    combined into a rollup instead, so their count never triggers a full rewrite. Superseded folders are
    deleted if this run wrote them; ``obsolete`` lists those from earlier runs.

    With ``unique_upserts``, the caller guarantees that no upsert has duplicate keys, saving a shuffle per upsert.
    """

    def __init__(
        self,
        folder: Folder,
        schema: StructType,
        merge: Callable[[DataFrame], DataFrame],
        unique_upserts: bool = False,
    ):
        self.folder = folder
        self.schema = schema
        self._merge = merge
        self._unique_upserts = unique_upserts
        self._own = TempFolderRegistry()
        self._live = self._find_live()

    def _find_live(self) -> list[str]:
        live_names = []
        for name in reversed(self.folder.names()):
            kinds = (
                _SNAPSHOT
                if live_names and live_names[0].endswith(_ROLLUP)
                else (_SNAPSHOT, _ROLLUP, _CHANGES)
            )
            if name.endswith(kinds) and (self.folder / name).is_complete():
                live_names.insert(0, name)
                if name.endswith(_SNAPSHOT):
                    break
        return live_names

    @property
    def version(self) -> int:
        """The version of the latest upsert, or -1 if there is none."""
        return _parse_version(self._live[-1]) if self._live else -1

    def read(self) -> DataFrame:
        """Return the table's current rows."""
        return self._read(self._live)

    def _read(self, names: list[str]) -> DataFrame:
        spark = self.folder.spark
        dfs = [
            spark.read.schema(self.schema).parquet((self.folder / name).path)
            for name in names
        ]
        if len(dfs) <= 1:
            # limit(0) tells the optimizer that the relation is empty, so it can eliminate joins against it.
            return dfs[0] if dfs else spark.createDataFrame([], self.schema).limit(0)
        versioned_dfs = (
            df.withColumn(VERSION_COLUMN, lit(_parse_version(name)))
            for name, df in zip(names, dfs)
        )
        return self._merged(reduce(DataFrame.union, versioned_dfs))

    def upsert(self, df: DataFrame, version: int | None = None) -> None:
        """Merge rows into the table. Streams pass their batch id as ``version`` to make replays idempotent."""
        version = self.version + 1 if version is None else version
        if version <= self.version:
            return
        versioned_df = df.withColumn(VERSION_COLUMN, lit(version))
        changes_df = (
            df.select(*self.schema.names)
            if self._unique_upserts
            else self._merged(versioned_df)
        )
        self._live.append(
            self._write(changes_df, version, _CHANGES if self._live else _SNAPSHOT)
        )
        snapshot_size, *pending_sizes = (
            (self.folder / name).size() for name in self._live
        )
        if sum(pending_sizes) > snapshot_size:
            self.compact()
        elif len(pending_sizes) > _MAX_PENDING_UPSERTS:
            self._fold(self._live[1:], _ROLLUP)

    def compact(self) -> None:
        """Compact pending upserts into a new snapshot."""
        if len(self._live) > 1:
            self._fold(self._live, _SNAPSHOT)

    def obsolete(self) -> list[str]:
        """Return paths from earlier runs that readers no longer need."""
        older_names = (
            name for name in self.folder.names() if self._live and name < self._live[-1]
        )
        return [
            (self.folder / name).path for name in older_names if name not in self._live
        ]

    def _fold(self, superseded_names: list[str], kind: str) -> None:
        self._live = [
            *self._live[: -len(superseded_names)],
            self._write(self._read(superseded_names), self.version, kind),
        ]
        for name in superseded_names:
            self._own.discard(self.folder / name)

    def _merged(self, df: DataFrame) -> DataFrame:
        return self._merge(df).select(*self.schema.names)

    def _write(self, df: DataFrame, version: int, kind: str) -> str:
        name = f"{version:012d}-{kind}"
        df.write.parquet((self.folder / name).path, mode="overwrite")
        (self.folder / name).mark_complete()
        self._own.add(self.folder / name)
        return name


def _parse_version(name: str) -> int:
    return int(name.partition("-")[0])
