import base64
import random
import re
import string
from collections import Counter
from pydoc_data.topics import topics

import pytest
import zstandard

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_id,
    prose,
    read_table_rows,
    create_texts_df,
)
from trailmill.llm import jobs
from trailmill.llm.compression_bands import (
    QualityRules,
    apply_quality_rules,
    fit_lower_bounds,
)


def reference_base_metrics(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": n_repeat_words,
        "base_failed": len(words) < 50 or 2 * n_repeat_words > len(words),
    }


def assert_metrics_match_reference(result, texts):
    assert result.keys() == texts.keys()
    for doc_id, text in texts.items():
        assert reference_base_metrics(text).items() <= result[doc_id].asDict().items()
        assert result[doc_id].kept == (result[doc_id].reason is None)
        assert not (result[doc_id].kept and result[doc_id].base_failed)


def test_measures_edge_case_and_long_texts_without_truncation(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "<a> #1 & b|c 100% $5 *",
        "a b",
        "c a b c",
        prose(0, 500_000) + " ###",
        "x" * 3_000_000,
    ]
    result = index_by_id(
        apply_quality_rules(create_texts_df(spark, texts).coalesce(1)).drop("text")
    )
    assert_metrics_match_reference(result, dict(enumerate(texts)))
    assert (result[0].ratio, result[0].n_chunks, result[0].reason) == (
        None,
        0,
        "too_short",
    )


def test_sample_matches_reference_metrics_and_retains_clean_documents(
    spark, sample_dir
):
    result = index_by_id(jobs.quality_rules(spark, sample_dir))
    assert_metrics_match_reference(
        result,
        {
            doc["doc_id"]: doc["text"]
            for doc in read_table_rows(sample_dir, "documents")
        },
    )
    clean_rows = [
        result[label["doc_id"]]
        for label in read_table_rows(sample_dir, "labels")
        if label["quality"] == 1
    ]
    assert all(row.kept for row in clean_rows if not row.base_failed)


def test_thresholds_are_inclusive(spark):
    distinct_words = [f"w{i}" for i in range(50)]
    half_repeated = (
        distinct_words[:15] + ["x"] + distinct_words[:15] + distinct_words[21:]
    )
    word_lists = [distinct_words, distinct_words[1:], half_repeated, half_repeated[:-1]]
    result = index_by_id(
        apply_quality_rules(create_texts_df(spark, map(" ".join, word_lists)))
    )
    assert [result[doc_id].base_failed for doc_id in range(4)] == [
        False,
        True,
        False,
        True,
    ]


def test_compression_bands_reject_low_quality_texts_that_pass_base_rules(spark):
    rng = random.Random(0)
    noise = " ".join(base64.b85encode(rng.randbytes(24)).decode() for _ in range(200))
    templated_text = " ".join(f"catalogue-item-number-{i:06}" for i in range(300))
    cyrillic = prose(3, 900).translate(
        {ord("a") + offset: 0x430 + offset for offset in range(26)}
    )
    expected = {
        templated_text: "repetitive",
        noise: "incompressible",
        f"{prose(1, 1500)} {templated_text[:3000]} {noise[:3000]}": "odd_chunks",
        cyrillic: None,
        **{prose(2, num_words): None for num_words in (60, 300, 3_000, 30_000)},
    }
    result = index_by_id(apply_quality_rules(create_texts_df(spark, expected)))
    assert not any(row.base_failed for row in result.values())
    assert [result[doc_id].reason for doc_id in range(len(expected))] == list(
        expected.values()
    )
    assert result[1].ratio == pytest.approx(
        len(zstandard.compress(noise.encode(), 3)) / len(noise)
    )
    assert (result[1].n_chunks, result[1].n_odd_chunks) == (7, 7)


def test_compression_ratio_bounds_depend_on_text_length(spark):
    rules = QualityRules(bands=((1_000, 0.0, 1.0), (100_000, 0.9, 1.0)))
    result = index_by_id(
        apply_quality_rules(
            create_texts_df(spark, [prose(0, 200), prose(0, 20_000)]), rules
        )
    )
    assert (result[0].reason, result[1].reason) == (None, "repetitive")


def test_fitted_lower_bounds_reject_mild_repetition_and_are_robust_to_duplicates(spark):
    clean_texts = [prose(seed, round(100 * 1.005**seed)) for seed in range(800)]
    padded_text = " ".join(
        f"{word} | | |" if i % 3 == 0 else word
        for i, word in enumerate(prose(1, 500).split())
    )
    high_entropy_text = " ".join(
        f"{word}{i}" if i % 4 == 0 else word
        for i, word in enumerate(prose(2, 600).split())
    )
    docs = create_texts_df(
        spark, [padded_text, *clean_texts, *[high_entropy_text] * 2_000, None]
    )
    initial_rules = QualityRules(max_repeat_percent=100, bands=((64, 0.3, 1.0),))
    fitted_rules = fit_lower_bounds(docs, initial_rules)
    before, after = (
        index_by_id(apply_quality_rules(docs, rules).drop("text"))
        for rules in (initial_rules, fitted_rules)
    )
    assert (before[0].reason, after[0].reason) == (None, "repetitive")
    assert all(after[doc_id].kept for doc_id in range(1, 2_801))
    assert fit_lower_bounds(docs.repartition(7), initial_rules) == fitted_rules


def test_lower_bounds_are_unchanged_without_usable_documents(spark):
    assert (
        fit_lower_bounds(create_texts_df(spark, []))
        == fit_lower_bounds(create_texts_df(spark, EDGE_CASE_TEXTS))
        == QualityRules()
    )


def test_retains_real_prose_regardless_of_other_documents(spark, sample_dir, tmp_path):
    english_texts = [" ".join(text.split()) for text in topics.values()]
    sample_texts = [doc["text"] for doc in read_table_rows(sample_dir, "documents")]
    create_texts_df(spark, english_texts + sample_texts).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    baseline = index_by_id(
        apply_quality_rules(create_texts_df(spark, english_texts)).drop("text")
    )
    assert (
        baseline.items()
        <= index_by_id(jobs.quality_rules(spark, str(tmp_path))).items()
    )
    assert sum(row.kept for row in baseline.values()) >= 0.95 * sum(
        not row.base_failed for row in baseline.values()
    )


def test_random_words_are_incompressible(spark):
    rng = random.Random(0)
    words = [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))
        for _ in range(10_000)
    ]
    texts = [" ".join(words[:count]) for count in (180, 250, 400, 700, 2_000, 10_000)]
    assert {
        row.reason
        for row in apply_quality_rules(create_texts_df(spark, texts)).collect()
    } == {"incompressible"}


def test_chunk_metrics_match_individually_compressed_chunks(spark):
    texts = [prose(seed, 60 * seed) + "ab" * 150 * (seed % 9) for seed in range(30)]
    rules = QualityRules(min_words=0, bands=((1, 0.0, 9.0),))
    for row in apply_quality_rules(create_texts_df(spark, texts), rules).collect():
        data = row.text.encode()
        chunks = [
            data[: start + 1_024][-1_024:]
            for start in range(0, len(data), 1_024)
            if len(data) >= 1_024
        ]
        num_outliers = sum(
            not 0.30 <= len(zstandard.compress(chunk, 3)) / 1_024 <= 0.74
            for chunk in chunks
        )
        assert (row.n_chunks, row.n_odd_chunks, row.kept) == (
            len(chunks),
            num_outliers,
            4 * num_outliers <= len(chunks),
        )
