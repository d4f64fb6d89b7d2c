"""Small test corpora and pure-Python reference implementations of the operators. All texts are synthetic."""

import hashlib
import random
import re
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from priceproof.llm.queries import reference_sql

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """doc row words lines term position site cut hashes first fingerprint group piece_no bin digest a.b
    part mask marks count depth content rank kept features label key""".split()

_SYLLABLES = "ba co di fu ga he ki lo mu na pe ri so tu va we".split()


def create_df(spark, rows: list[tuple], schema: str = DOCUMENTS_SCHEMA) -> DataFrame:
    """Create a DataFrame from tuples, padding short rows with nulls."""
    struct = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct.names, row)) for row in rows], to_arrow_schema(struct)
    )
    return spark.createDataFrame(table, struct).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("other").alias(name) for name in CONFLICTING_COLUMNS))


def generate_prose(seed: int, n_words: int = 120) -> str:
    """Generate sentences of synthetic words, twelve words per line."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[pos : pos + 12]).capitalize() + "."
        for pos in range(0, n_words, 12)
    )


def make_edge_case_documents() -> list[tuple]:
    """Return rows covering nulls in every column, blank and very long texts, duplicates and an ID collision."""
    return [
        (9000, None, "en", "a"),
        (9001, "", "en", "a"),
        (9002, " \t\n\r\n ", None, "a"),
        (9003, "ÉCOLE École \U0001f600 İ x y\x0bz", "fr", None),
        (9004, generate_prose(9004, 60_000), "en", "a"),
        (9005, "again " * 20_000, "en", "a"),
        (9006, generate_prose(9006), "en", "a"),
        (9006, generate_prose(9006), "en", "a"),
        (9006, generate_prose(9007), "en", "b"),
        (None, generate_prose(9008), None, None),
        (None, None, None, None),
    ]


def read_table_rows(data_dir: Path, name: str) -> list[dict]:
    return pq.read_table(data_dir / f"{name}.parquet").to_pylist()


def run_reference_sql(data_dir: Path, query_name: str) -> list[dict]:
    """Run a query's reference SQL in DuckDB against a data directory and return the rows."""
    connection = duckdb.connect()
    for name in ("documents", "labels", "pages", "conversations"):
        if (table_path := data_dir / f"{name}.parquet").exists():
            connection.read_parquet(str(table_path)).create_view(name)
    return pa.table(connection.sql(reference_sql(query_name))).to_pylist()


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def plain_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def word_ngrams(words: list[str], size: int) -> list[tuple]:
    return [tuple(words[pos : pos + size]) for pos in range(len(words) - size + 1)]


def compute_quality_counts(text: str | None) -> tuple:
    """Count words, word characters, symbols, duplicate lines and repeated words, and flag base rule failures."""
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    counts = Counter(word_ngrams(words, 3))
    repeated = {
        pos + n
        for pos, ngram in enumerate(word_ngrams(words, 3))
        if counts[ngram] > 1
        for n in range(3)
    }
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


def compute_overlaps(texts: list[str | None], items: list[tuple]) -> list[tuple]:
    """Return (word count, matched word count, matched item IDs, contamination flag) for each text."""
    index = {}
    for item_id, text in items:
        if words := plain_words(text):
            for ngram in word_ngrams(words, min(13, len(words))):
                index.setdefault(ngram, set()).add(item_id)
    sizes, results = set(map(len, index)), []
    for words in map(plain_words, texts):
        hits = [
            (pos, ngram)
            for size in sizes
            for pos, ngram in enumerate(word_ngrams(words, size))
            if ngram in index
        ]
        n_hit = len({pos + n for pos, ngram in hits for n in range(len(ngram))})
        ids = sorted(
            {
                str(hit_id)
                for _, ngram in hits
                for hit_id in index[ngram]
                if hit_id is not None
            }
        )
        results.append((len(words), n_hit, ids, n_hit > 0 and 20 * n_hit >= len(words)))
    return results


def simhash(text: str | None) -> int:
    words = split_on_whitespace(lower_ascii(text))
    shingles = word_ngrams(words, min(3, len(words))) if words else []
    hashes = [
        f"{xxhash.xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def groups(fingerprints: set[int], max_distance: int) -> dict[int, int]:
    """Map each fingerprint to the minimum of its connected component, using pairwise Hamming distances."""
    roots, unvisited = {}, set(fingerprints)
    for root in sorted(fingerprints):
        queue = [root] if root in unvisited else []
        unvisited.discard(root)
        for node in queue:
            roots[node] = root
            neighbors = {
                other
                for other in unvisited
                if ((node ^ other) % 2**64).bit_count() <= max_distance
            }
            unvisited -= neighbors
            queue.extend(neighbors)
    return roots
