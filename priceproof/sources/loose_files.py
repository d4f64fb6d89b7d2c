"""Read and write documents as individual files in folders, as saved by a browser or mail client."""

import os
import posixpath
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    format_string,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    right,
    shiftright,
    struct,
    substr,
    substring_index,
    try_url_decode,
    url_encode,
    when,
    xxhash64,
    zeroifnull,
)

from priceproof.functions.python_values import per_value, flat_map_column
from priceproof.functions.text import replace_literal
from priceproof.sources.folders import Folder, materialize, create_temp_folder

_IDS_PER_FOLDER_BITS = 12
_FILE_ID_PATTERN = r"\Aid(-?[0-9]+)_"
_BYTES_PER_TASK = 32 << 20

# File systems limit names to 255 bytes; leave room for the id prefix.
_MAX_FILENAME_LENGTH = 220

# Non-data files left by writers: commit markers, Hadoop checksums, and temporary files from ``land_files``.
_METADATA_FILE_PATTERN = r"\A(?:_SUCCESS|\..+\.crc|\.[0-9a-f]{32})\z"
# Relative paths that Spark's file sources treat as hidden or still being written.
_HIDDEN_PATH_PATTERN = r"/[_.]|\._COPYING_(?:/|\z)"


def _encode_filename() -> Column:
    """URL-encode ``filename``, using "~" in place of "%", so it contains only path-safe characters."""
    return replace_literal(
        replace_literal(url_encode("filename"), "*", "%2A"), "%", "~"
    )


def _resolve_file_system(folder: Folder) -> tuple[fs.FileSystem, str]:
    # Arrow expects s3:// rather than Hadoop's s3a:// scheme.
    return fs.FileSystem.from_uri(folder.uri().replace("s3a://", "s3://", 1))


def land_files(documents: DataFrame, folder: Folder) -> None:
    """Write each document's ``content`` to ``<folder>/<group>/id<file_id>_<filename>`` from the executors.

    Filenames are encoded to prevent path traversal, and truncated from the left if too long for the
    file system. Each path depends only on its row, so task retries are idempotent.
    """
    files_df = documents.select(
        shiftright("file_id", _IDS_PER_FOLDER_BITS).alias("group"),
        format_string(
            "id%d_%s", "file_id", right(_encode_filename(), lit(_MAX_FILENAME_LENGTH))
        ).alias("name"),
        coalesce("content", lit(b"")).alias("content"),
    )
    file_system, root = _resolve_file_system(folder)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in batch["group"].unique().to_pylist():
                file_system.create_dir(f"{root}/{group}")
            for group, name, data in zip(
                *(column.to_pylist() for column in batch.columns)
            ):
                temp_path = f"{root}/{group}/.{uuid.uuid4().hex}"
                with file_system.open_output_stream(temp_path) as stream:
                    stream.write(data)
                file_system.move(temp_path, f"{root}/{group}/{name}")
        yield from ()

    files_df.mapInArrow(write_files, "name string").write.format("noop").mode(
        "append"
    ).save()
    folder.mark_complete()


def read_files(spark: SparkSession, path: str, suffix: str = "") -> DataFrame:
    """Recursively read the files whose names end in ``suffix`` as ``file_id``, ``filename`` and ``content``.

    Spark's ``binaryFile`` source skips empty files and names starting with "_" or ".", so the executors list
    and read those separately. Files from ``land_files`` keep their id; other files use a hash of their path.
    """
    folder = Folder(spark, path)
    if not folder.exists():
        raise FileNotFoundError(f"There are no files at {path}")
    file_system, root = _resolve_file_system(folder)
    name = substring_index("inner_path", "/", -1)
    is_hidden = col("inner_path").rlike(_HIDDEN_PATH_PATTERN)

    def get_relative_path(base_path: str) -> Column:
        prefix_length = len(
            posixpath.dirname(base_path) if folder.is_file() else base_path
        )
        return substr("path", lit(prefix_length + 1)).alias("inner_path")

    def read_content(path: str) -> bytes:
        with file_system.open_input_file(path) as file:
            return file.read()

    matching_df = (
        list_files(folder)
        .select("*", get_relative_path(root))
        .filter(name.endswith(suffix) & ~name.rlike(_METADATA_FILE_PATTERN))
    )
    observed_df = matching_df.observe(
        observation := Observation(), zeroifnull(F.sum("size")).alias("n_bytes")
    )
    hidden_or_empty_df = materialize(observed_df.filter(is_hidden | expr("size = 0")))
    regular_df = (
        spark.read.load(
            path, "binaryFile", recursiveFileLookup=True, pathGlobFilter=f"*{suffix}"
        )
        .select(get_relative_path(folder.qualified()), "content")
        .filter(~is_hidden)
        # Spark assumes an open cost of 4 MiB per file, which would create far too many tasks for small files.
        .coalesce(
            max(
                spark.sparkContext.defaultParallelism,
                observation.get["n_bytes"] // _BYTES_PER_TASK,
            )
        )
    )
    file_id = regexp_extract(name, _FILE_ID_PATTERN, 1).try_cast("bigint")
    decoded_name = try_url_decode(
        replace_literal(regexp_replace(name, _FILE_ID_PATTERN, ""), "~", "%")
    )
    return regular_df.union(
        hidden_or_empty_df.select(
            "inner_path", per_value(read_content, "binary")("path")
        )
    ).select(
        coalesce(file_id, xxhash64("inner_path")).alias("file_id"),
        coalesce(when(file_id.isNotNull(), decoded_name), name).alias("filename"),
        "content",
    )


def list_files(folder: Folder) -> DataFrame:
    """List the ``path`` and ``size`` of every file at or under ``folder``, including hidden and empty files.

    Entries are streamed in small batches, and subfolders are distributed across tasks.
    """
    spark, (file_system, root) = folder.spark, _resolve_file_system(folder)

    def iter_entries(path: str) -> Iterator[dict]:
        """Yield a folder's immediate children, with a null size for subfolders."""
        if (path_info := file_system.get_file_info(path)).is_file:
            yield {"path": path, "size": path_info.size}
        elif isinstance(file_system, fs.LocalFileSystem):
            with os.scandir(path) as entries:
                for entry in entries:
                    yield {
                        "path": entry.path,
                        "size": None if entry.is_dir() else entry.stat().st_size,
                    }
        else:
            yield from (
                {"path": entry.path, "size": entry.size}
                for entry in file_system.get_file_info(fs.FileSelector(path))
            )

    def walk_files(entry: dict) -> Iterator[dict]:
        if entry["size"] is None:
            yield from (
                file
                for child in iter_entries(entry["path"])
                for file in walk_files(child)
            )
        else:
            yield entry

    schema = "path STRING, size BIGINT"
    top_level_df = flat_map_column(
        spark.range(1, numPartitions=1).select(lit(root).alias("top")),
        "top",
        iter_entries,
        schema,
    )
    repartitioned_df = top_level_df.repartition(
        spark.sparkContext.defaultParallelism, "path"
    ).select(struct("*").alias("entry"))
    return flat_map_column(repartitioned_df, "entry", walk_files, schema)


def round_trip_through_files(documents: DataFrame, parent: Folder) -> DataFrame:
    """Write documents to a temporary folder under ``parent`` and read them back, restoring truncated filenames."""
    folder = create_temp_folder(parent.spark, parent)
    is_truncated = length(_encode_filename()) > _MAX_FILENAME_LENGTH
    observation = Observation()
    land_files(
        documents.observe(observation, count_if(is_truncated).alias("n_shortened")),
        folder,
    )
    files_df = read_files(folder.spark, folder.path)
    if not observation.get["n_shortened"]:
        return files_df
    joined_df = files_df.join(
        documents.filter(is_truncated).selectExpr("file_id", "filename AS full_name"),
        "file_id",
        "left",
    )
    return joined_df.selectExpr(
        "file_id", "coalesce(full_name, filename) AS filename", "content"
    )
