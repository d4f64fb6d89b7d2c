"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages except the
last preserve the input schema. A null id, language or source is treated as a regular value, and empty input
produces empty output. Other edge cases are documented on each stage.
"""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, length, xxhash64

from priceproof.llm.boilerplate import drop_boilerplate
from priceproof.llm.decontamination import drop_contaminated
from priceproof.llm.packing import pack_pieces
from priceproof.llm.quality import drop_low_quality
from priceproof.llm.queries import SEQUENCE_TOKENS, read_corpus, training_pieces
from priceproof.llm.simhash import drop_near_duplicates
from priceproof.sources.folders import Folder, scratch_scope, create_temp_folder
from priceproof.sources.tables import get_table_folder


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive, or outliers for their language and source.

    Null and empty texts are dropped, and long texts are evaluated without truncation. Duplicate rows get the
    same result, and thresholds are inclusive.
    """
    return drop_low_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines shared by ten or more sources and update ``n_chars``.

    Fully mirrored texts are left to the near-dedup stage. All rows are kept, including duplicates. Null texts
    stay null, boilerplate-only texts become empty, and long texts are processed without truncation.
    """
    cleaned = drop_boilerplate(docs)
    return (
        cleaned.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else cleaned
    )


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group.

    Identical rows collapse to one. Null and empty texts count as duplicates of each other, and long texts are
    hashed without truncation.
    """
    return drop_near_duplicates(docs, shingle_words=3, radius=3)


def benchmark_decontamination(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps with benchmark items.

    Null and empty texts are kept, and long texts are searched without truncation. Duplicate rows get the same result.
    """
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ``ids`` and sequence position; see ``concat_sequences``.

    A null or empty text yields only the end-of-document token, and long texts are split without losing tokens.
    Duplicate rows are packed separately, and ties between pieces of equal length are broken by hash.
    """
    packed = pack_pieces(training_pieces(docs), SEQUENCE_TOKENS)
    return packed.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("simhash_near_dedup", simhash_near_dedup),
    ("benchmark_decontamination", benchmark_decontamination),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table. Each result is written as Parquet and read by the next stage.

    If ``output_dir`` is set, results are persisted there under ``<stage>/<attempt>`` and a rerun resumes after
    the last completed stage. If the input files have changed, every stage is rerun as a new attempt.
    """
    output = Folder(spark, output_dir) if output_dir else create_temp_folder(spark)
    docs = read_corpus(spark, sf_dir, "documents")
    lineage = _input_fingerprint(spark, sf_dir) if output_dir else ""
    for name, stage in STAGES:
        attempt = len((output / name).names())
        marker = f"_from-{hashlib.sha256(lineage.encode()).hexdigest()}"
        if not (output / name / str(attempt) / marker).is_complete():
            attempt += 1
            with scratch_scope():
                stage(spark, docs, sf_dir).write.parquet(
                    (output / name / str(attempt)).path
                )
            (output / name / str(attempt) / marker).mark_complete()
        docs = spark.read.parquet((output / name / str(attempt)).path)
        lineage += f" {name}/{attempt}"
    return docs


def _input_fingerprint(spark: SparkSession, sf_dir: str) -> str:
    """Fingerprint the input files by path, size and modification time, without reading any data columns."""

    def hash_file_metadata(table_name: str) -> str:
        table = spark.read.parquet(get_table_folder(spark, sf_dir, table_name).path)
        files = table.select(
            "_metadata.file_path",
            "_metadata.file_size",
            "_metadata.file_modification_time",
        )
        return str(files.distinct().agg(bit_xor(xxhash64("*"))).first()[0])

    return " ".join(map(hash_file_metadata, ("documents", "benchmark")))
