import math
import re
import shutil
import statistics
import zlib
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_id,
    prose,
    read_table_rows,
    create_texts_df,
)
from trailmill.llm import jobs
from trailmill.llm.quality_classifier import (
    HASH_BITS,
    FtrlConfig,
    score_quality,
    train_quality_classifier,
)
from trailmill.llm.sampling import bounded_sample
from trailmill.llm.texts import HASH_MULTIPLIER
from trailmill.schemas import literal_table

LABELS_SCHEMA = "doc_id bigint, label int"


def junk(seed, words, lang="aa"):
    """Generate low-quality text by corrupting each word of synthetic prose."""
    corrupt_word = [
        lambda word: f"{word.upper()}!!",
        lambda word: f"{word} |",
        lambda word: f"{word} " * 8,
    ][seed % 3]
    return " ".join(map(corrupt_word, prose(seed, words, lang).split()))


@pytest.fixture(scope="module")
def training(spark):
    docs_df = create_texts_df(
        spark,
        [(prose if seed % 2 else junk)(seed, 30 + 3 * seed) for seed in range(120)],
    )
    return docs_df, literal_table(
        spark, [(seed, seed % 2) for seed in range(120)], LABELS_SCHEMA
    )


def test_ftrl_updates_match_published_algorithm():
    ftrl = FtrlConfig(alpha=0.3, beta=1.0, l1=0.2, l2=0.5, epochs=6)
    z = [0.0] * 3
    n = [0.0] * 3
    values = [1.0, -0.5, 0.01]

    def compute_weight(i):
        thresholded_z = (
            0 if abs(z[i]) <= ftrl.l1 else z[i] - math.copysign(ftrl.l1, z[i])
        )
        return -thresholded_z / ((ftrl.beta + math.sqrt(n[i])) / ftrl.alpha + ftrl.l2)

    for _ in range(ftrl.epochs):
        weights = [compute_weight(i) for i in range(3)]
        error = 1 / (1 + math.exp(-np.dot(weights, values))) - 1
        for i, gradient in enumerate(error * value for value in values):
            z[i] += (
                gradient
                - (math.sqrt(n[i] + gradient**2) - math.sqrt(n[i]))
                / ftrl.alpha
                * weights[i]
            )
            n[i] += gradient**2
    fitted_weights = ftrl.fit([(np.arange(3), np.array(values), 1)])
    assert fitted_weights[:3] == pytest.approx([compute_weight(i) for i in range(3)])
    assert np.count_nonzero(fitted_weights) == 2


def test_detects_low_quality_text_in_unseen_language_and_at_end_of_long_document(
    spark, training
):
    weights = train_quality_classifier(*training, shard_rows=50)
    clean_texts = [prose(seed, 200, "cc") for seed in range(3)]
    corrupted_texts = [
        *(junk(seed, 200, "cc") for seed in range(3)),
        f"{prose(0, 20_000)} {junk(0, 400_000)}",
    ]
    scores = index_by_id(
        score_quality(
            create_texts_df(spark, clean_texts + corrupted_texts + EDGE_CASE_TEXTS),
            weights,
        ).drop("text")
    )
    assert [scores[doc_id].score > 0.5 for doc_id in range(7)] == [True] * 3 + [
        False
    ] * 4
    assert all(0 <= row.score <= 1 for row in scores.values())
    assert scores[7].score == scores[8].score


def test_learns_label_that_depends_on_word_order(spark):
    texts = [
        f"{prose(seed, 60)} {['rare gem', 'gem rare'][seed % 2]} {prose(-seed, 60)}"
        for seed in range(400)
    ]
    docs_df = create_texts_df(spark, texts)
    labels_df = literal_table(
        spark, [(seed, seed % 2) for seed in range(300)], LABELS_SCHEMA
    )
    scores = index_by_id(
        score_quality(docs_df, train_quality_classifier(docs_df, labels_df))
    )
    assert all(round(scores[seed].score) == seed % 2 for seed in range(300, 400))


def test_training_ignores_partitioning_duplicates_and_invalid_labels(spark, training):
    docs_df, labels_df = training
    invalid_labels_df = literal_table(
        spark, [(None, 1), (1, None), (2, 7), (999, 0)], LABELS_SCHEMA
    )
    null_docs_df = literal_table(
        spark, [(None, "text"), (500, None)], "doc_id bigint, text string"
    )
    dirty_training = docs_df.union(docs_df).union(null_docs_df).repartition(
        5
    ), labels_df.union(labels_df).union(invalid_labels_df).repartition(2)
    assert np.array_equal(
        *(
            train_quality_classifier(*tables, shard_rows=50)
            for tables in (training, dirty_training)
        )
    )


def test_all_scores_are_one_half_without_labels(spark, training):
    weights = train_quality_classifier(
        training[0], literal_table(spark, [], LABELS_SCHEMA)
    )
    assert {
        row.score
        for row in score_quality(
            create_texts_df(spark, EDGE_CASE_TEXTS), weights
        ).collect()
    } == {0.5}


def test_training_sample_is_bounded_and_deterministic(spark):
    first, second = (
        bounded_sample(spark.range(0, 5_000, numPartitions=n_partitions), 100).collect()
        for n_partitions in (1, 7)
    )
    assert first == second and len(first) == 100
    assert bounded_sample(spark.range(30), 100).count() == 30


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, sample_dir, tmp_path
):
    result = index_by_id(jobs.quality_scores(spark, sample_dir))
    labels = read_table_rows(sample_dir, "labels")
    assert len(result) == len(read_table_rows(sample_dir, "documents"))
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in result.items()
    )
    assert all(row.predicted == (row.score >= 0.3) for row in result.values())
    held_out = [label for label in labels if result[label["doc_id"]].held_out]
    assert (
        statistics.mean(
            result[label["doc_id"]].predicted == label["quality"] for label in held_out
        )
        >= 0.97
    )

    for label in held_out:
        label["quality"] = 1 - label["quality"]
    shutil.copy(f"{sample_dir}/documents.parquet", tmp_path)
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    assert index_by_id(jobs.quality_scores(spark, str(tmp_path))) == result


def reference_score(text, weights):
    """Compute the expected quality score, accumulating the dot product one feature at a time."""

    def lookup_weight(*tokens):
        multiplier = int(HASH_MULTIPLIER)
        return weights[
            reduce(
                lambda acc, x: ((acc ^ acc >> 29) * multiplier + x)
                * multiplier
                % 2**64,
                tokens,
            )
            >> 64 - HASH_BITS
        ]

    def classify_byte(byte):
        return ord(
            "a"
            if byte > 127 or chr(byte).islower()
            else re.sub("[A-Z]", "A", re.sub("[0-9]", "0", chr(byte)))
        )

    words = (text or "").encode().split()
    word_hashes = [
        xxhash.xxh3_64_intdigest(word.decode().lower().encode()) for word in words
    ]
    bigrams = list(pairwise(word_hashes))
    shapes = [
        classify_byte(word[0]) << 9 | classify_byte(word[-1]) << 1 | (len(word) < 5)
        for word in words
    ]
    repeat_flags = [
        0,
        *(
            (bigram in bigrams[:i]) + 2 * (bigram[0] == bigram[1])
            for i, bigram in enumerate(bigrams)
        ),
    ][: len(words)]
    margin = (
        sum(
            lookup_weight(length_bucket, 0)
            for length_bucket in range(1, int(2 * math.log2(len(words) + 1)) + 2)
        )
        / 4
    )
    for family, ngrams in enumerate([set(zip(word_hashes)), set(bigrams)], start=1):
        margin += sum(
            lookup_weight(*ngram, family) / math.sqrt(len(ngrams)) for ngram in ngrams
        )
    for family, ngrams in enumerate(
        [zip(shapes), pairwise(shapes), zip(repeat_flags), pairwise(repeat_flags)],
        start=3,
    ):
        margin += sum(lookup_weight(*ngram, family) / len(words) for ngram in ngrams)
    return 1 / (1 + math.exp(-margin))


def test_scores_match_reference_implementation(spark):
    weights = np.random.default_rng(0).normal(0, 0.5, 1 << HASH_BITS)
    texts = [
        *EDGE_CASE_TEXTS[:7],
        *EDGE_CASE_TEXTS[8:],
        *(prose(seed, 150, "bb").title() for seed in range(3)),
    ]
    for row in score_quality(create_texts_df(spark, texts), weights).collect():
        assert row.score == pytest.approx(reference_score(row.text, weights))
