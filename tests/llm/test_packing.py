import math
import random
import struct
import zlib
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from priceproof.llm import tokens
from priceproof.llm.packing import best_fit_decreasing, concat_sequences, pack_pieces
from priceproof.llm.queries import packing_layout
from priceproof.llm.tokens import tokenize_to_pieces, vocabulary_file
from tests.llm.support import (
    create_df,
    make_edge_case_documents,
    generate_prose,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"


@cache
def tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(str(vocabulary_file(name)))


def compute_expected_pieces(
    rows: list[tuple], name: str, max_length: int
) -> list[tuple]:
    pieces = []
    for doc_id, text, *_ in rows:
        token_ids = [
            *tokenizer(name).encode(text or "", add_special_tokens=False).ids,
            1,
        ]
        for piece_index, start in enumerate(range(0, len(token_ids), max_length)):
            chunk = token_ids[start : start + max_length]
            pieces.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    len(chunk),
                    struct.pack(f"<{len(chunk)}I", *chunk),
                )
            )
    return pieces


def count_contiguous_sequences(packed: list[dict], capacity: int) -> int:
    end_offsets = {}
    for piece in sorted(
        packed, key=lambda piece: (piece["offset"], piece["length"] or 0)
    ):
        assert piece["offset"] == end_offsets.get(piece["sequence_id"], 0)
        end_offsets[piece["sequence_id"]] = piece["offset"] + (piece["length"] or 0)
    assert max(end_offsets.values()) <= capacity
    return len(end_offsets)


def test_packs_entire_corpus_near_optimally(spark, corpus):
    expected = compute_expected_pieces(
        [(doc["doc_id"], doc["text"]) for doc in read_table_rows(corpus, "documents")],
        WORDS,
        4096,
    )
    result = packing_layout(spark, str(corpus)).toArrow()
    assert_same_rows(
        result.select(range(5)),
        [(*piece[:4], zlib.crc32(piece[4])) for piece in expected],
    )
    assert (
        count_contiguous_sequences(result.to_pylist(), 4096)
        <= math.ceil(sum(piece[3] for piece in expected) / 4096) + 1
    )


@pytest.mark.parametrize("name, by_word", [(WORDS, True), (BYTES, False)])
def test_edge_case_rows_match_full_text_tokenization(spark, name, by_word):
    rng = random.Random(1)
    fragments = [*"aeΣİ1.' \t\n\v\0\x1c\x85\xa0́ 가\U0001f600", "'s", "<|endoftext|>"]
    rows = [(n, "".join(rng.choices(fragments, k=40))) for n in range(200)]
    rows += [
        *make_edge_case_documents(),
        (300, "a " * 63),
        (301, "a " * 64),
        (302, "x" * 50_000),
    ]
    pieces_df = tokenize_to_pieces(
        with_conflicting_columns(create_df(spark, rows)),
        vocabulary_file(name),
        64,
        1,
        by_word,
    )
    assert_same_rows(pieces_df, compute_expected_pieces(rows, name, 64))


def test_word_cache_preserves_token_ids_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(tokens, "_BLOCK_BYTES", 500)
    monkeypatch.setattr(tokens, "_MAX_KNOWN_BYTES", 4000)
    rows = [(n, generate_prose(n % 20) if n % 7 else None) for n in range(90)]
    pieces_df = tokenize_to_pieces(
        create_df(spark, rows).coalesce(1), vocabulary_file(WORDS), 64, 1, by_word=True
    )
    assert_same_rows(pieces_df, compute_expected_pieces(rows, WORDS, 64))


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20), max_size=40))
def test_best_fit_decreasing_matches_naive_implementation(sizes):
    bin_loads = []
    for size in sorted(sizes, reverse=True):
        if best_load := max(
            (load for load in bin_loads if load + size <= 20), default=0
        ):
            bin_loads.remove(best_load)
        bin_loads.append(best_load + size)
    bin_ids, _ = best_fit_decreasing(np.array(sizes, np.int64), 20)
    assert sorted(filter(None, np.bincount(bin_ids, sizes))) == sorted(bin_loads)


def test_merges_underfilled_bins_across_groups(spark, without_broadcasts):
    rng = random.Random(1)
    rows = [(n, rng.randint(1, 3)) for n in range(2000)]
    packed = collect_rows(
        pack_pieces(
            create_df(spark, rows, "n long, length long"), 1000, group_size=20, fan_in=4
        )
    )
    assert sorted((piece["n"], piece["length"]) for piece in packed) == rows
    assert count_contiguous_sequences(packed, 1000) <= 7


def test_layout_is_independent_of_row_order_and_partitioning(spark):
    rows = [(n % 150, 1 + n % 50) for n in range(300)]
    pieces_df = create_df(spark, rows, "n long, length long")
    expected = collect_rows(pack_pieces(pieces_df, 64, group_size=40))
    assert_same_rows(
        pack_pieces(
            pieces_df.repartition(7).sortWithinPartitions("length"), 64, group_size=40
        ),
        expected,
    )


def test_bins_without_room_for_another_piece_are_not_merged(spark):
    packed = collect_rows(
        pack_pieces(create_df(spark, [(6,)] * 200, "length long"), 10, group_size=10)
    )
    assert count_contiguous_sequences(packed, 10) == 200


def test_sequences_concatenate_piece_token_ids(spark):
    rows = [
        (3, b"aaa", 0),
        (3, b"aaa", 0),
        (2, b"bb", 0),
        (2, b"bb", 0),
        (5, b"ccccc", 0),
    ]
    packed_df = pack_pieces(
        with_conflicting_columns(
            create_df(spark, rows, "length long, ids binary, offset long")
        ),
        5,
    )
    assert_same_rows(
        concat_sequences(packed_df).drop("sequence_id"),
        [(b"aaabb", [3, 2])] * 2 + [(b"ccccc", [5])],
    )


def test_by_word_rejects_tokenizer_that_encodes_whitespace(spark):
    with pytest.raises(ValueError, match="encodes white space"):
        tokenize_to_pieces(
            create_df(spark, []), vocabulary_file(BYTES), 8, 1, by_word=True
        )


def test_null_lengths_oversized_pieces_and_empty_input(spark):
    assert (
        count_contiguous_sequences(
            collect_rows(
                pack_pieces(create_df(spark, [(None,), (0,), (4,)], "length long"), 5)
            ),
            5,
        )
        == 1
    )
    with pytest.raises(ValueError, match="does not fit"):
        pack_pieces(create_df(spark, [(6,)], "length long"), 5)
    assert (
        pack_pieces(
            tokenize_to_pieces(
                create_df(spark, []), vocabulary_file(WORDS), 8, 1, by_word=True
            ),
            8,
        ).count()
        == 0
    )
