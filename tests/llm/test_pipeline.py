from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import DOCUMENTS_SCHEMA, replace_random_words, prose
from tests.llm.test_packing import reference_token_ids, validate_sequence_sizes
from tests.outages import losing_shuffles, retried_stages
from trailmill.llm.jobs import default_tokenizer
from trailmill.scaling.scratch import leaving_no_tables
from trailmill.schemas import literal_table
from trailmill.sources.folders import list_matching_names

# Fake credential, used only for testing.
SECRET = "9f3c1be07a55d2c48e61b0aa37f4d9c2"
CLEAN_DOCS = {doc_id: prose(doc_id, 100 + 9 * doc_id) for doc_id in range(60)}
INJECTED_DOCS = {
    100: CLEAN_DOCS[7].upper(),
    101: replace_random_words(CLEAN_DOCS[50], 0, 3),
    102: replace_random_words(CLEAN_DOCS[50], 1, 80),
    103: "buy now " * 200,
    104: " ".join(f"catalogue-item-{number:06}" for number in range(300)),
    105: None,
    106: "",
    107: f'{prose(107, 200)} token = "{SECRET}" {prose(108, 50)}',
    108: prose(109, 9_000),
    None: prose(110, 100),
}
CONFLICTING_COLUMNS = [
    "kept",
    "size",
    "copies",
    "target",
    "original",
    "secrets",
    "result",
    "length",
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    sources = {107: "code", 108: None, None: "code"}
    rows = [
        (
            doc_id,
            text,
            None,
            sources.get(doc_id, ["books", "web", "wiki"][(doc_id or 0) % 3]),
            text and len(text) or 0,
        )
        for doc_id, text in [
            *CLEAN_DOCS.items(),
            *INJECTED_DOCS.items(),
            (3, CLEAN_DOCS[3]),
        ]
    ]
    path = tmp_path_factory.mktemp("corpus")
    docs_df = literal_table(spark, rows, DOCUMENTS_SCHEMA).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, F.lit("own"))
    )
    docs_df.write.parquet(str(path / "documents.parquet"))
    return path


@pytest.fixture(scope="module")
def after(spark, folder):
    """Return the output rows of each pipeline stage, keyed by stage name."""
    docs_df = spark.read.parquet(str(folder / "documents.parquet"))
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, str(folder)).write.parquet(str(folder / name))
        input_df = docs_df
        docs_df = spark.read.parquet(str(folder / name))
        assert name == "packing" or docs_df.schema == input_df.schema
        results[name] = docs_df.collect()
    return results


def ids(rows):
    return Counter(row.doc_id for row in rows)


def test_quality_rules_drop_only_low_quality_documents(after):
    assert ids(after["quality_rules"]) == Counter(
        [*CLEAN_DOCS, 3, 100, 101, 102, 107, 108, None]
    )


def test_deduplication_keeps_one_document_per_group(after):
    assert ids(after["jaccard_join"]) == Counter([*CLEAN_DOCS, 102, 107, 108, None])


def test_only_the_secret_is_masked(after):
    (changed_row,) = set(after["secret_scan"]) - set(after["jaccard_join"])
    assert changed_row.text == INJECTED_DOCS[107].replace(
        SECRET, "[SECRET]"
    ) and changed_row.n_chars == len(changed_row.text)
    assert ids(after["secret_scan"]) == ids(after["jaccard_join"])


def test_source_mix_resamples_rows_without_modifying_them(after):
    word_counts = Counter()
    for row in after["source_mix"]:
        word_counts[row.source] += len(row.text.split())
    assert (
        set(after["source_mix"]) < set(after["secret_scan"])
        and ids(after["source_mix"])[107] == 3
    )
    assert word_counts["books"] / word_counts["web"] == pytest.approx(5, rel=0.05)
    assert {
        row[name] for row in after["source_mix"] for name in CONFLICTING_COLUMNS
    } == {"own"}


def test_packs_every_source_mix_row(after):
    mixed_rows = after["source_mix"]
    expected = Counter(
        (row.doc_id, *token)
        for row, tokens in zip(
            mixed_rows,
            reference_token_ids([row.text for row in mixed_rows], default_tokenizer()),
        )
        for token in enumerate(tokens)
    )
    pieces = (
        (piece.doc_id, piece.start, np.frombuffer(piece.token_ids, "<u4"))
        for piece in after["packing"]
    )
    assert (
        Counter(
            (doc_id, *token)
            for doc_id, start, tokens in pieces
            for token in enumerate(tokens, start)
        )
        == expected
    )
    assert np.mean(validate_sequence_sizes(after["packing"], 2048)) >= 0.95 * 2048


def test_end_to_end_run_matches_staged_run_and_cleans_up_intermediate_tables(
    spark, folder, after
):
    with leaving_no_tables(spark, "test") as scratch_dir:
        assert Counter(corpus_pipeline.run(spark, str(folder)).collect()) == Counter(
            after["packing"]
        )
        assert len(list_matching_names(spark, scratch_dir, "*")) == 1


def test_output_is_unchanged_after_repeated_shuffle_loss(spark, folder, after):
    with losing_shuffles(spark) as affected_job_ids:
        pieces = corpus_pipeline.run(spark, str(folder)).collect()
    assert retried_stages(spark, affected_job_ids)
    assert Counter(pieces) == Counter(after["packing"])


def test_empty_input_returns_no_rows(spark, tmp_path):
    literal_table(spark, [], DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
