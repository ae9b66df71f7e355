import base64
import random
import re
from collections import Counter
from functools import cache
from hashlib import sha256
from itertools import accumulate
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_id,
    prose,
    read_table_rows,
    create_texts_df,
)
from trailmill.llm import jobs
from trailmill.llm.tokenizer_alignment import GROUP_DIGESTS, GROUPS, align_tokenizers
from trailmill.schemas import literal_table

TOKENIZER_PATHS = [
    jobs.default_tokenizer(name)
    for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")
]


@cache
def tokenizers():
    a_tokenizer = Tokenizer.from_file(TOKENIZER_PATHS[0])
    a_tokenizer.encode_special_tokens = True
    ranks = map(
        str.split,
        Path(jobs.default_tokenizer("byte_bpe_50k.tiktoken")).read_text().splitlines(),
    )
    return (
        a_tokenizer,
        {int(rank): base64.b64decode(entry) for entry, rank in ranks},
        SentencePieceProcessor(TOKENIZER_PATHS[1]),
    )


def reference_alignment(text):
    """Tokenize the full text without chunking and compute its alignment groups and links byte by byte."""
    a_tokenizer, bytes_by_id, b_tokenizer = tokenizers()
    a_ids = a_tokenizer.encode(f" {text}", add_special_tokens=False).ids
    b_ids = b_tokenizer.encode(text or "")
    a_bytes = [bytes_by_id[token] for token in a_ids]
    b_bytes = [
        (
            bytes([int(piece[1:-1], 16)])
            if re.fullmatch("<0x..>", piece)
            else piece.replace("▁", " ").encode()
        )
        for piece in map(b_tokenizer.id_to_piece, b_ids)
    ]
    if not text or not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
        return [], []
    byte_to_token = (
        [index for index, token in enumerate(side) for _ in token]
        for side in (a_bytes, b_bytes)
    )
    links = [(a_ids[i], b_ids[j]) for i, j in dict.fromkeys(zip(*byte_to_token))]
    a_boundaries, b_boundaries = (
        {end: n for n, end in enumerate(accumulate(map(len, side), initial=0))}
        for side in (a_bytes, b_bytes)
    )
    shared_offsets = sorted(a_boundaries.keys() & b_boundaries.keys())
    return [
        (
            a_ids[a_boundaries[x] : a_boundaries[y]],
            b_ids[b_boundaries[x] : b_boundaries[y]],
        )
        for x, y in zip(shared_offsets, shared_offsets[1:])
    ], links


def reference_results(texts):
    alignments = {doc_id: reference_alignment(text) for doc_id, text in texts.items()}
    counts = Counter(pair for _, links in alignments.values() for pair in set(links))
    max_counts = Counter()
    for (a, _), count in counts.items():
        max_counts[a] = max(max_counts[a], count)
    rows = []
    for doc_id, (groups, links) in alignments.items():
        serialized = ";".join(
            "|".join(",".join(map(str, side)) for side in group) for group in groups
        )
        sizes = (
            *(sum(len(group[side]) for group in groups) for side in (0, 1)),
            len(groups),
            len(links),
        )
        scores = sum(counts[pair] == max_counts[pair[0]] for pair in links), sum(
            counts[pair] for pair in links
        )
        rows.append(
            (
                doc_id,
                *sizes,
                *scores,
                serialized and sha256(serialized.encode()).hexdigest(),
            )
        )
    return sorted(rows), sorted(
        (a, b, count, count == max_counts[a]) for (a, b), count in counts.items()
    )


def generate_edge_case_texts():
    rng = random.Random(0)
    parts = [
        *"   \n\r\t\x0b\x1c\x00\x85\xa0   　﻿;.1é汉あ😀",
        "the",
        "'s",
        "<|endoftext|>",
        "<s>",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(1, 14))) for _ in range(3_000)]
    return [
        *EDGE_CASE_TEXTS,
        *texts,
        " ",
        "a ",
        "a  ",
        "a ▁ b",
        "<0x41>",
        *["one of many copies"] * 700,
    ]


def test_sample_alignment_matches_reference(spark, sample_dir):
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_table_rows(sample_dir, "documents")
    }
    assert (
        sorted(jobs.token_alignment(spark, sample_dir).collect())
        == reference_results(texts)[0]
    )


@pytest.mark.parametrize("max_broadcast_pairs", [0, 20, 1_000_000])
def test_edge_case_texts_match_reference_across_broadcast_thresholds(
    spark, max_broadcast_pairs
):
    texts = generate_edge_case_texts()
    result = align_tokenizers(
        create_texts_df(spark, texts),
        *TOKENIZER_PATHS,
        GROUP_DIGESTS,
        max_broadcast_pairs,
    )
    assert tuple(sorted(df.collect()) for df in result) == reference_results(
        dict(enumerate(texts))
    )


def test_fully_aligns_long_text_and_aligns_duplicates_once(spark):
    aligned_count = spark.sparkContext.accumulator(0)
    original_derive = GROUPS.derive
    instrumented_groups = GROUPS._replace(
        derive=lambda batch: aligned_count.add(len(batch.words))
        or original_derive(batch)
    )
    texts = [prose(0, 250_000), "▁", *["unbelievably so"] * 50]
    result = index_by_id(
        align_tokenizers(
            create_texts_df(spark, texts), *TOKENIZER_PATHS, instrumented_groups
        ).documents
    )
    assert all(
        result[doc_id].groups == reference_alignment(text)[0]
        for doc_id, text in enumerate(texts)
    )
    assert aligned_count.value == 3


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "a"), (1, "a"), (None, "a")]])
def test_counts_each_row_as_a_document_despite_conflicting_columns(spark, rows):
    docs_df = literal_table(spark, rows, "doc_id bigint, text string")
    docs_df = docs_df.withColumns(
        dict.fromkeys(["digest", "copies", "n_a", "salt"], F.lit("?"))
    )
    result = (
        align_tokenizers(docs_df, *TOKENIZER_PATHS)
        .documents.select("doc_id", "count_sum")
        .collect()
    )
    assert Counter(result) == Counter(
        (doc_id, 3 if text else 0) for doc_id, text in rows
    )
