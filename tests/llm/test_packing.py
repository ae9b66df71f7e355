import os
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_TEXTS, prose, read_table_rows, create_texts_df
from trailmill.llm import jobs
from trailmill.llm.packing import assemble_sequences, pack_pieces
from trailmill.llm.packing_plan import (
    full_patterns,
    non_negative_least_squares,
    plan_packing,
)
from trailmill.llm.tokenizing import tokenize_and_split
from trailmill.schemas import literal_table

LENGTHS_SCHEMA = "doc_id bigint, start bigint, length bigint"


def reference_token_ids(texts, path):
    encodings = Tokenizer.from_file(path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [np.array([*encoding.ids, 1], "<u4") for encoding in encodings]


def validate_sequence_sizes(pieces, window):
    """Return the token count of each sequence.

    Asserts that sequence IDs are consecutive from 0 and that each sequence fits the window and has no gaps.
    """
    sequences = defaultdict(list)
    for piece in pieces:
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    assert sorted(sequences) == list(range(len(sequences)))
    for offsets, lengths in (zip(*sorted(spans)) for spans in sequences.values()):
        assert (
            list(offsets) == list(accumulate(lengths, initial=0))[:-1]
            and sum(lengths) <= window
        )
    return [sum(length for _, length in spans) for spans in sequences.values()]


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_documents_round_trip_through_padded_sequences(spark, vocabulary):
    path = os.path.join(os.environ["TOKENIZER_DIR"], vocabulary)
    special_text = "a<|endoftext|>b <|ENDOFTEXT|> <|startoftext|>. IT'S it's. 'S J̌ ÀÞß!!, x.y ×÷ A1."
    texts = [
        *EDGE_CASE_TEXTS,
        special_text,
        "a " * 63,
        "a " * 64,
        "z" * 5_000,
        prose(0, 30_000, "bb").title(),
    ]
    texts += [prose(seed, seed) for seed in range(60)]
    packed_df = pack_pieces(
        tokenize_and_split(create_texts_df(spark, texts), path, window=64), window=64
    )
    pieces = sorted(packed_df.collect())
    sequences = sorted(assemble_sequences(packed_df, window=64, pad_id=7).collect())
    assert sorted(validate_sequence_sizes(pieces, 64)) == sorted(
        sequence.n_tokens for sequence in sequences
    )

    reconstructed = defaultdict(list)
    for piece in pieces:
        assert piece.start == len(reconstructed[piece.doc_id])
        ids = np.frombuffer(sequences[piece.sequence_id].token_ids, "<u4")
        reconstructed[piece.doc_id] += ids[
            piece.offset : piece.offset + piece.length
        ].tolist()
    assert reconstructed == {
        doc_id: ids.tolist()
        for doc_id, ids in enumerate(reference_token_ids(texts, path))
    }
    assert all(piece.doc_tokens == len(reconstructed[piece.doc_id]) for piece in pieces)


def test_pads_sequences_to_window_unless_length_is_power_of_two(spark):
    rows = [
        (size, 0, size, size, np.full(size, 9, "<u4").tobytes()) for size in (3, 4, 8)
    ]
    packed_df = literal_table(
        spark,
        rows,
        "sequence_id long, offset long, doc_id long, length long, token_ids binary",
    )
    sequences = sorted(assemble_sequences(packed_df, window=8, pad_id=7).collect())
    assert [np.frombuffer(row.token_ids, "<u4").tolist() for row in sequences] == [
        [9] * 3 + [7] * 5,
        [9] * 4,
        [9] * 8,
    ]


def test_packs_all_sample_tokens_with_low_padding(spark, sample_dir):
    docs = read_table_rows(sample_dir, "documents")
    pieces = jobs.packed_pieces(spark, sample_dir).collect()
    tokens = dict(
        zip(
            [doc["doc_id"] for doc in docs],
            reference_token_ids(
                [doc["text"] for doc in docs], jobs.default_tokenizer()
            ),
        )
    )
    packed_counts = Counter()
    for doc_id, start, length, checksum, doc_tokens, *_ in sorted(pieces):
        assert (start, doc_tokens) == (packed_counts[doc_id], len(tokens[doc_id]))
        assert checksum == zlib.crc32(tokens[doc_id][start : start + length])
        packed_counts[doc_id] += length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens.items()
    }
    assert np.mean(validate_sequence_sizes(pieces, 2048)) >= 0.985 * 2048


@pytest.mark.parametrize(
    "shortest, longest",
    [(1_100, 1_100), (1_030, 1_500), (700, 1_000), (10, 60), (1, 1)],
)
def test_sequence_count_is_near_optimal_across_length_distributions(
    spark, shortest, longest
):
    lengths = np.random.default_rng(0).integers(shortest, longest + 1, 5_000).tolist()
    pieces = pack_pieces(
        literal_table(
            spark, [(n, 0, length) for n, length in enumerate(lengths)], LENGTHS_SCHEMA
        )
    ).collect()
    packed_counts = Counter()
    for piece in sorted(pieces):
        assert piece.start == packed_counts[piece.doc_id]
        packed_counts[piece.doc_id] += piece.length
    assert list(packed_counts.values()) == lengths
    assert len(validate_sequence_sizes(pieces, 2048)) <= 1.01 * np.ceil(
        sum(lengths) / 2048
    )


def test_pieces_that_fit_the_packing_plan_are_not_split(spark):
    lengths = [1_000, 648, 395] * 200 + [1_500] * 40
    pieces = pack_pieces(
        literal_table(
            spark, [(n, 0, length) for n, length in enumerate(lengths)], LENGTHS_SCHEMA
        )
    ).collect()
    assert sum(piece.length == lengths[piece.doc_id] for piece in pieces) >= 0.95 * len(
        lengths
    )


def test_handles_duplicates_null_ids_and_conflicting_columns_regardless_of_partitioning(
    spark,
):
    docs_df = literal_table(
        spark,
        [(1, "a b"), (1, "a b"), (None, "a b c"), (None, None)] * 5,
        "doc_id long, text string",
    )
    pieces_df = tokenize_and_split(
        docs_df.withColumn("length", F.lit("own")), jobs.default_tokenizer(), window=8
    )
    pieces_df = pieces_df.withColumns(
        dict.fromkeys(["offset", "piece", "piece_no", "rank", "units"], F.lit("own"))
    )
    first, second = (
        pack_pieces(pieces_df.repartition(n_partitions), window=8).collect()
        for n_partitions in (1, 5)
    )
    assert (
        Counter(first) == Counter(second)
        and sum(validate_sequence_sizes(first, 8)) == 55
    )
    token_counts = Counter(
        (row.doc_id, row.start + i)
        for row in first
        if row.rank == "own"
        for i in range(row.length)
    )
    assert token_counts == {
        (1, 0): 10,
        (1, 1): 10,
        (1, 2): 10,
        (None, 0): 10,
        (None, 1): 5,
        (None, 2): 5,
        (None, 3): 5,
    }


def test_respects_window_that_is_not_a_multiple_of_unit_size(spark):
    pieces_df = literal_table(
        spark, [(length, 0, length) for length in range(1, 101)], LENGTHS_SCHEMA
    )
    assert (
        sum(
            validate_sequence_sizes(
                pack_pieces(pieces_df, window=100, max_units=16).collect(), 100
            )
        )
        == 5_050
    )


@pytest.mark.parametrize("length", [None, 0, 9])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="between 1 and 8"):
        pack_pieces(literal_table(spark, [(1, 0, length)], LENGTHS_SCHEMA), window=8)


def test_empty_input_returns_no_pieces(spark):
    assert (
        pack_pieces(
            tokenize_and_split(create_texts_df(spark, []), jobs.default_tokenizer())
        ).collect()
        == []
    )


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.integers(0, 5) | st.integers(0, 10**12), min_size=1, max_size=24),
    st.integers(1, 4),
)
def test_plan_covers_histogram_exactly(counts, depth):
    planned_counts = Counter()
    for pattern, repeats in plan_packing(np.array([0, *counts]), depth).items():
        assert repeats > 0 and 0 < sum(pattern) <= len(counts)
        for length in pattern:
            planned_counts[length] += repeats
    assert planned_counts == Counter(dict(enumerate(counts, start=1)))


def test_least_squares_finds_optimal_packing_that_best_fit_misses():
    histogram = np.bincount([4] * 1_000 + [3] * 2_000, minlength=11)
    assert plan_packing(histogram) == {(4, 3, 3): 1_000}
    assert sum(plan_packing(histogram, depth=1).values()) > 1_100
    assert list(full_patterns(4, 3, 4)) == [(4,), (3, 1), (2, 2), (2, 1, 1)]


@pytest.mark.parametrize("seed", range(10))
def test_nnls_solution_satisfies_kkt_conditions(seed):
    rng = np.random.default_rng(seed)
    matrix = rng.random((12, 30))
    target = rng.random(12) * 10
    solution = non_negative_least_squares(matrix, target)
    neg_gradient = (target - matrix @ solution) @ matrix
    assert (
        solution.min() >= 0
        and neg_gradient.max() < 1e-7
        and np.abs(neg_gradient * solution).max() < 1e-7
    )
