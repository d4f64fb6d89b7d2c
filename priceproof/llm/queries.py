"""Run each operator on its full table in a data folder with production settings, returning a compact result."""

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_min,
    array_size,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    sort_array,
    transform,
)

from priceproof.llm.boilerplate import remove_boilerplate
from priceproof.llm.chats import collapse_snapshots
from priceproof.llm.decontamination import find_contamination
from priceproof.llm.filter_audit import audit_filters
from priceproof.llm.licenses import scan_licenses
from priceproof.llm.main_text import extract_main_text
from priceproof.llm.packing import pack_pieces
from priceproof.llm.prefix_trie import (
    Trie,
    number_turns,
    build_prefix_trie,
    with_end_digests,
)
from priceproof.llm.quality import rate_quality
from priceproof.llm.quality_model import (
    MIN_SCORE,
    score_quality,
    extract_text_features,
    train_quality_model,
)
from priceproof.llm.secret_scan import (
    SECRET_PATTERNS,
    RANDOM_KIND,
    scan_secrets,
    format_spans,
)
from priceproof.llm.simhash import find_near_duplicates
from priceproof.llm.tokens import tokenize_to_pieces, vocabulary_file
from priceproof.llm.warc_reader import read_packages, resolve_revisits
from priceproof.llm.warc_writer import PAGE_ID_HEADER, write_packages
from priceproof.sources.folders import materialize, create_temp_folder
from priceproof.sources.tables import get_table_folder

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT_ID = 1
# One in every N_FOLDS documents is held out from training.
N_FOLDS = 5

# A single file up to this size may be one row group, which only one task can read.
_ROW_GROUP_BYTES = 128 << 20
_MIN_TASK_BYTES = 512 << 10


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet``, repartitioning a small single-file table to increase parallelism."""
    table = get_table_folder(spark, data_dir, name)
    df = spark.read.parquet(table.path)
    size = table.size() if table.is_file() else 0
    n_tasks = min(spark.sparkContext.defaultParallelism, size // _MIN_TASK_BYTES)
    return df.repartition(n_tasks) if n_tasks > 1 and size <= _ROW_GROUP_BYTES else df


def reference_sql(name: str) -> str:
    """Return the DuckDB reference SQL for the named query. Not every query has one."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text("utf-8")


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive the pages as ZIP-packaged WARC files, then read them back and report on each page."""
    packages = write_packages(
        read_corpus(spark, data_dir, "pages"),
        output_dir or create_temp_folder(spark).path,
    )
    records = read_packages(packages, trust_indexes=True).select(
        col("headers")[PAGE_ID_HEADER.lower()].try_cast("long").alias("page_id"),
        length("payload").cast("long").alias("payload_bytes"),
        *("payload_digest", "record_type", "record_id", "refers_to", "reason"),
    )
    return resolve_revisits(
        materialize(records), ["page_id", "payload_bytes", "payload_digest"]
    ).select(
        "page_id",
        coalesce("original.payload_bytes", "payload_bytes").alias("payload_bytes"),
        coalesce("original.payload_digest", "payload_digest").alias("payload_digest"),
        "record_type",
        col("original.page_id").alias("refers_to"),
        "reason",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with benchmark items."""
    docs, benchmark = (
        read_corpus(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc.doc_id",
        "n_words",
        "n_hit",
        _array_length(col("item_ids")).alias("n_items"),
        sha2(concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        "contaminated",
        _array_length(col("near_item_ids")).alias("n_near_items"),
    )


def maximal_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the conversations that are not a prefix of a longer one, with their loss spans."""
    chats = collapse_snapshots(read_corpus(spark, data_dir, "conversations"))
    spans = transform(
        "loss_spans", lambda span: concat_ws(":", span["start"], span["end"])
    )
    return chats.withColumn("loss_spans", concat_ws(",", spans))


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines shared by many sources from each document."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "source", "text")
    return remove_boilerplate(docs).drop("source")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    return find_near_duplicates(read_corpus(spark, data_dir, "documents")).select(
        "doc.doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        col("first.doc_id").alias("component_id"),
    )


def training_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Run ``tokenize_to_pieces`` with the training vocabulary and add the ``ids_crc32`` checksum."""
    tokenizer = vocabulary_file("word_bpe_49k.json", tokenizer_dir)
    pieces = tokenize_to_pieces(
        docs, tokenizer, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID, by_word=True
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))


def packing_layout(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the documents into training sequences and return the position of each piece."""
    pieces = training_pieces(read_corpus(spark, data_dir, "documents"), tokenizer_dir)
    return pack_pieces(pieces.drop("ids"), SEQUENCE_TOKENS)


def secret_findings(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count and locate the credentials and random strings in each document."""

    def filter_secrets(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    ranks_file = vocabulary_file("byte_bpe_50k.tiktoken", tokenizer_dir)
    return scan_secrets(read_corpus(spark, data_dir, "documents"), ranks_file).select(
        "doc_id",
        *(
            _array_length(filter_secrets(kind)).alias(f"n_{kind}")
            for kind in SECRET_PATTERNS
        ),
        sha2(format_spans(filter_secrets(*SECRET_PATTERNS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        _array_length(filter_secrets(RANDOM_KIND)).alias("n_random"),
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    articles = extract_main_text(read_corpus(spark, data_dir, "pages"))
    return articles.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the licenses it names or quotes. The base columns cover only license family names."""

    def format_labels(matches: Column) -> Column:
        return concat_ws(",", sort_array(array_distinct(matches["label"])))

    family_matches = F.filter("matches", lambda match: match["is_family"])
    return scan_licenses(read_corpus(spark, data_dir, "documents")).select(
        "doc.doc_id",
        "n_words",
        _array_length(family_matches).alias("n_base"),
        array_min(family_matches["start"]).cast("long").alias("first_word"),
        array_max(family_matches["start"]).cast("long").alias("last_word"),
        format_labels(family_matches).alias("base_labels"),
        format_labels(col("matches")).alias("labels"),
        coalesce(array_max("matches.similarity"), lit(0.0)).alias("score"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document against the quality thresholds for its language and source."""
    return rate_quality(read_corpus(spark, data_dir, "documents")).select(
        *(
            "doc.doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            "kept",
        ),
        concat_ws(",", "failed_rules").alias("failed_rules"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the quality model on an 80% split of the labels and score all documents."""
    held_out = coalesce(crc32(col("doc_id").cast("string")) % N_FOLDS == 0, lit(False))
    features = materialize(
        extract_text_features(read_corpus(spark, data_dir, "documents"))
    )
    model = train_quality_model(
        features, read_corpus(spark, data_dir, "labels").filter(~held_out)
    )
    scored = score_quality(features, model).select("doc.doc_id", "score", "objection")
    predicted = (col("score") >= MIN_SCORE).cast("int")
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "objection",
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count what each of five filters removes per language, for every filter ordering."""
    docs, labels = (
        read_corpus(spark, data_dir, name) for name in ("documents", "labels")
    )
    return (
        audit_filters(docs, labels)
        .withColumn("filter_order", concat_ws("", "filter_order"))
        .drop("filter")
    )


def shared_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every distinct conversation prefix and the tokens saved by sharing it."""
    return trie_report(
        build_prefix_trie(number_turns(read_corpus(spark, data_dir, "conversations")))
    )


def trie_report(trie: Trie) -> DataFrame:
    """Return the trie's nodes, each with a digest of the conversations that end at that node."""
    metric_cols = "n_convs", "n_children", "n_leaves", "saved_tokens"
    return with_end_digests(trie).select(
        "conv_id", "depth", "parent_conv_id", *metric_cols, "ends_sha256"
    )


def _array_length(values: Column) -> Column:
    return array_size(values).cast("long")
