import math
import statistics
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    index_by_id,
    prose,
    read_table_rows,
    create_texts_df,
)
from trailmill.llm import jobs
from trailmill.llm.language_id import identify_language, train_language_trees
from trailmill.schemas import literal_table

EXAMPLES = [
    (lang, prose(seed, 150, lang)) for lang in SYLLABLES for seed in range(4)
] + [("aa", "x"), ("aa", "x")]


def train(spark, examples, **options):
    return train_language_trees(
        literal_table(spark, examples, "lang string, text string"), **options
    )


def ppm_bits(training_texts, text, order):
    """Return the code length of ``text`` in bits, computed byte by byte using PPM method C with exclusion."""
    context_counts = defaultdict(Counter)
    for data in (
        bytes(order) + training_text.encode() for training_text in training_texts
    ):
        for pos in range(order, len(data)):
            for depth in range(order + 1):
                context_counts[data[pos - depth : pos]][data[pos]] += 1
    bits, data = 0.0, bytes(order) + text.encode()
    for pos in range(order, len(data)):
        excluded = set()
        for counts in filter(
            None,
            (context_counts[data[pos - depth : pos]] for depth in range(order, -1, -1)),
        ):
            total = sum(
                count for byte, count in counts.items() if byte not in excluded
            ) + len(counts)
            bits -= math.log2((counts[data[pos]] or len(counts)) / total)
            if counts[data[pos]]:
                break
            excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("order", [0, 3, 6])
def test_code_lengths_match_reference_ppm(spark, order):
    texts = [*EDGE_CASE_TEXTS[3:9], "q", *(prose(9, 40, lang) for lang in SYLLABLES)]
    result = index_by_id(
        identify_language(
            create_texts_df(spark, texts).coalesce(1),
            train(spark, EXAMPLES, order=order),
        )
    )
    for doc_id, text in enumerate(texts):
        bits = {
            lang: ppm_bits(
                [example for label, example in EXAMPLES if label == lang], text, order
            )
            for lang in SYLLABLES
        }
        best_lang = min(bits, key=bits.get)
        score = 1 / sum(
            2 ** (bits[best_lang] - lang_bits) for lang_bits in bits.values()
        )
        assert result[doc_id][2:] == (
            best_lang,
            pytest.approx(score),
            pytest.approx(bits[best_lang]),
        )


def test_probabilities_sum_to_one_in_each_context(spark):
    trees = train(spark, EXAMPLES)
    for context in (b"\0\0\0", b" th", b"sch", b"zzq", b"qqe"):
        ngrams = int.from_bytes(context) * 256 + np.arange(256)
        assert [
            np.exp2(-tree.code_lengths(ngrams)).sum() for tree in trees.values()
        ] == pytest.approx([1, 1, 1])


def test_rare_ngrams_are_not_pruned(spark):
    training_texts = ["ab" * 5_000, "quiz"]
    trees = train(spark, [("aa", text) for text in training_texts])
    row = identify_language(create_texts_df(spark, ["quiz abab"]), trees).first()
    assert row.bits == pytest.approx(ppm_bits(training_texts, "quiz abab", 3))


def test_training_caps_texts_per_language_and_keeps_all_their_ngrams(spark):
    char_examples = [("aa", chr(code)) for code in range(1, 128)]
    trees = train(
        spark, char_examples * 3 + [("bb", "rare")], order=0, max_training_texts=5
    )
    assert [len(tree.levels[0].grams) for tree in trees.values()] == [5, 3]
    sampled_texts = [chr(ngram) for ngram in trees["aa"].levels[0].grams]
    assert trees["aa"].code_lengths(np.arange(128)).sum() == pytest.approx(
        ppm_bits(sampled_texts * 3, "".join(map(chr, range(128))), 0)
    )


def test_very_long_text_is_scored_without_truncation(spark):
    prefix = prose(5, 2_000, "aa")
    passage = " " + prose(6, 1_000, "bb")
    texts = [prefix + passage * repeats for repeats in (1, 2, 1_000)]
    result = index_by_id(
        identify_language(create_texts_df(spark, texts), train(spark, EXAMPLES)).drop(
            "text"
        )
    )
    assert result[2].lang_pred == "bb"
    single_lang = index_by_id(
        identify_language(
            create_texts_df(spark, texts), train(spark, EXAMPLES[4:8])
        ).drop("text")
    )
    assert single_lang[2].bits == pytest.approx(
        single_lang[0].bits + 999 * (single_lang[1].bits - single_lang[0].bits),
        rel=1e-12,
    )


def test_language_is_undetermined_without_letters_or_trained_models(spark):
    texts_df = create_texts_df(spark, [None, "", "12 !? 😀", "word"])
    result = index_by_id(identify_language(texts_df, train(spark, EXAMPLES)))
    assert [result[doc_id][2:] for doc_id in range(3)] == [("und", 0.0, None)] * 3
    assert (
        train(spark, [])
        == train(spark, [(None, "text"), ("aa", None), ("bb", "")])
        == {}
    )
    assert {row.lang_pred for row in identify_language(texts_df, {}).collect()} == {
        "und"
    }


def test_language_ties_are_broken_alphabetically(spark):
    trees = train(spark, [("zz", "same text"), ("mm", "same text")])
    assert identify_language(create_texts_df(spark, ["same"]), trees).first()[2:4] == (
        "mm",
        0.5,
    )


def test_held_out_documents_are_classified_without_label_leakage(
    spark, sample_dir, tmp_path
):
    result = index_by_id(jobs.document_languages(spark, sample_dir))
    docs = read_table_rows(sample_dir, "documents")
    held_out = [doc for doc in docs if zlib.crc32(str(doc["doc_id"]).encode()) % 4 == 2]
    assert {doc["doc_id"] for doc in held_out} == {
        doc_id for doc_id, row in result.items() if row.held_out
    }
    assert (
        statistics.mean(
            result[doc["doc_id"]].lang_pred == doc["lang"] for doc in held_out
        )
        >= 0.99
    )
    for doc in held_out:
        doc["lang"] = "xx"
    pq.write_table(pa.Table.from_pylist(docs), tmp_path / "documents.parquet")
    assert index_by_id(jobs.document_languages(spark, str(tmp_path))) == result
