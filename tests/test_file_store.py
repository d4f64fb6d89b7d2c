"""Tests for FileStore: upsert write amplification, stale data limits and crash recovery at each step."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from priceproof.sources.file_store import FileStore
from priceproof.sources.folders import Folder
from priceproof.sources.merged_table import MergeOnReadTable
from tests.support import assert_same_rows, table

SCHEMA = "url STRING, fetch INT, content BINARY"
FILE_BYTES = 20_000


def newest(files):
    return (
        files.withColumn("last", F.max("fetch").over(Window.partitionBy("url")))
        .filter("fetch = last")
        .drop("last")
    )


def make_fetched_files(file_ids, fetch_no):
    return {
        n: (f"u{n}", fetch_no, random.Random(f"{n} {fetch_no}").randbytes(FILE_BYTES))
        for n in file_ids
    }


def get_file_sizes(directory):
    return {path: path.stat().st_size for path in directory.rglob("*.parquet")}


@pytest.fixture
def open_store(spark, tmp_path):
    return lambda **limits: FileStore(
        Folder(spark, tmp_path), StructType.fromDDL(SCHEMA), ["url"], newest, **limits
    )


def test_upserting_one_percent_of_files_writes_about_one_percent_of_bytes(
    spark, open_store, tmp_path
):
    initial_files = make_fetched_files(range(1000), 1)
    updated_files = make_fetched_files(range(0, 1000, 100), 2)
    open_store(shelf_bytes=4 << 20).upsert(table(spark, initial_files.values(), SCHEMA))
    sizes_before = get_file_sizes(tmp_path)
    for batch in (updated_files, updated_files, make_fetched_files(range(500), 0)):
        open_store().upsert(table(spark, batch.values(), SCHEMA))
    sizes_after = get_file_sizes(tmp_path)
    assert (
        sizes_before.items() <= sizes_after.items()
        and 1.01 <= sum(sizes_after.values()) / sum(sizes_before.values()) <= 1.012
    )
    assert_same_rows(
        open_store().files(), list((initial_files | updated_files).values())
    )

    single_file_df = open_store().files("url = 'u100'")
    assert_same_rows(single_file_df, [updated_files[100]])
    assert (
        len(
            {
                path.split("/")[-2]
                for path in single_file_df.inputFiles()
                if "shelves" in path
            }
        )
        == 1
    )
    assert not any("shelves" in path for path in open_store().entries().inputFiles())


def test_growing_store_adds_partitions_and_limits_stale_rows(
    spark, open_store, tmp_path
):
    current_files = {}
    for fetch_no, file_ids in enumerate(
        [range(2), range(4), range(40), range(5), range(3, 30)]
    ):
        current_files |= (batch := make_fetched_files(file_ids, fetch_no))
        open_store(max_waste=0.25, shelf_bytes=10 * FILE_BYTES).upsert(
            table(spark, batch.values(), SCHEMA)
        )
        assert (
            len(current_files)
            >= 0.75 * spark.read.parquet(str(tmp_path / "shelves")).count()
        )
    assert len(list((tmp_path / "shelves").glob("shelf=*"))) == 5
    assert_same_rows(open_store().files(), list(current_files.values()))


@pytest.mark.parametrize(
    "owner, step, is_committed",
    [(MergeOnReadTable, "upsert", False), (FileStore, "_rewrite", True)],
)
def test_interrupted_upsert_is_atomic(
    spark, open_store, tmp_path, monkeypatch, owner, step, is_committed
):
    old_rows = [("a", 1, b"x"), ("b", 1, None)]
    new_rows = [("a", 2, b""), ("b", 2, b"y"), ("c", 2, b"z")]
    assert_same_rows(open_store().files(), [])
    open_store().upsert(table(spark, old_rows, SCHEMA))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(owner, step, lambda *_: 1 / 0)
        open_store(max_waste=0).upsert(table(spark, new_rows, SCHEMA))
    assert_same_rows(open_store().files(), new_rows if is_committed else old_rows)
    open_store(max_waste=0).upsert(table(spark, new_rows, SCHEMA))
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "shelves")).select("url", "fetch", "content"),
        new_rows,
    )


def test_partition_lost_during_compaction_is_restored_from_journal_exactly_once(
    spark, open_store, tmp_path, monkeypatch
):
    def simulate_partition_loss(store):
        (tmp_path / "shelves/shelf=0").rename(tmp_path / "lost")
        raise OSError("power cut")

    open_store().upsert(table(spark, [("a", 1, b"old"), ("b", 1, b"kept")], SCHEMA))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(FileStore, "_copy_journal", simulate_partition_loss)
        open_store(max_waste=0).upsert(table(spark, [("a", 2, b"new")], SCHEMA))
    open_store().upsert(table(spark, [("c", 1, b"later")], SCHEMA))
    assert_same_rows(
        open_store().files(), [("a", 2, b"new"), ("b", 1, b"kept"), ("c", 1, b"later")]
    )
