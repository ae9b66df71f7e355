import re
from collections import Counter
from itertools import cycle

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_id,
    read_table_rows,
    create_texts_df,
)
from trailmill.llm import jobs
from trailmill.llm.mixing import MixConfig, mix_sources, explode_copies, with_size
from trailmill.schemas import literal_table

SIZES_SCHEMA = "doc_id bigint, source string, size bigint"


def reference_targets(sizes):
    """Compute per-source targets by iteratively capping shares and redistributing the excess."""
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([5, 2, 1])
        )
    )
    capped_targets = {}
    while True:
        remaining_budget, uncapped_weight = sum(sizes.values()) - sum(
            capped_targets.values()
        ), sum(weights.values())
        shares = {
            source: remaining_budget * weight / uncapped_weight
            for source, weight in weights.items()
        }
        sources_over_cap = [
            source for source, share in shares.items() if share > 3 * sizes[source]
        ]
        if not sources_over_cap:
            return shares | capped_targets
        for source in sources_over_cap:
            capped_targets[source] = 3 * sizes[source]
            del weights[source]


def assert_mix_matches_targets(rows, tolerance):
    source_sizes, sampled_sizes = Counter(), Counter()
    for row in rows:
        source_sizes[row.source] += row.size or 0
        sampled_sizes[row.source] += row.taken
    targets = reference_targets(source_sizes)
    for row in rows:
        assert (row.source_size, row.target) == (
            source_sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert row.taken == row.copies * (row.size or 0) and 0 <= row.copies <= 3
        assert (
            abs(row.copies - row.target / row.source_size) < 1
            if row.size
            else row.copies == 0
        )
    assert dict(sampled_sizes) == pytest.approx(targets, **tolerance)


def test_size_is_word_count_of_full_text(spark):
    texts = [*EDGE_CASE_TEXTS, "word " * 1_000_000]
    sizes = index_by_id(with_size(create_texts_df(spark, texts)).drop("text"))
    assert [sizes[doc_id].size for doc_id in sorted(sizes)] == [
        len(re.findall(r"\S+", text or "", re.A)) for text in texts
    ]


def test_sample_mix_matches_targets_within_tolerance(spark, sample_dir):
    rows = jobs.source_mix(spark, sample_dir).collect()
    assert len(rows) == len(read_table_rows(sample_dir, "documents"))
    assert_mix_matches_targets(rows, {"rel": 0.02})


def test_excess_redistribution_is_independent_of_partitioning_and_plan(spark, request):
    counts = {
        "B": 5,
        "a": 2_000,
        "b": 60,
        "é": 150,
        "～": 300,
        "😀": 700,
        None: 400,
        "": 1,
    }
    sources = [source for source, count in counts.items() for _ in range(count)]
    docs_df = literal_table(
        spark,
        [
            (doc_id, source, 1 + doc_id * 7 % 90)
            for doc_id, source in enumerate(sources)
        ],
        SIZES_SCHEMA,
    )
    rows = mix_sources(docs_df, jobs.MIX_CONFIG).collect()
    assert_mix_matches_targets(rows, {"abs": 2})
    request.getfixturevalue("tight_limits")
    assert sorted(
        mix_sources(docs_df.repartition(7), jobs.MIX_CONFIG).collect()
    ) == sorted(rows)


def test_documents_are_sampled_in_proportion_to_priority(spark):
    docs_df = literal_table(
        spark,
        [(doc_id, "web", [10, 20, 40][doc_id % 3]) for doc_id in range(9_000)],
        SIZES_SCHEMA,
    )
    config = MixConfig({"web": 1}, budget=0.3, priority=lambda size: size)
    sampling_rates = dict(
        mix_sources(docs_df, config).groupBy("size").avg("copies").collect()
    )
    assert sampling_rates == pytest.approx({10: 0.1, 20: 0.2, 40: 0.4}, abs=0.02)


def test_weights_apply_by_source_name_and_seed_changes_sample(spark):
    docs_df = literal_table(
        spark,
        [(doc_id, ["a", "b", None][doc_id % 3], 10) for doc_id in range(300)],
        SIZES_SCHEMA,
    )
    first_df, second_df = (
        mix_sources(docs_df, MixConfig({"a": 3, None: 1}, seed=seed)) for seed in (1, 2)
    )
    assert dict(explode_copies(first_df).groupBy("source").count().collect()) == {
        "a": 225,
        None: 75,
    }
    assert sorted(first_df.collect()) != sorted(second_df.collect())


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [
        (1, "a", 9),
        (1, "a", 9),
        (None, "a", 4),
        (None, "a", 4),
        (2, "a", None),
        (3, "empty", 0),
        (4, None, 30),
    ]
    colliding_columns = dict.fromkeys(
        ["rank", "scale", "target", "copies", "source_no"], F.lit("own")
    )
    mixed_rows = mix_sources(
        literal_table(spark, rows, SIZES_SCHEMA).withColumns(colliding_columns),
        jobs.MIX_CONFIG,
    ).collect()
    assert_mix_matches_targets(mixed_rows, {"abs": 15})
    assert (
        Counter(row[:3] for row in mixed_rows if row.rank == "own") == Counter(rows)
        and len(set(mixed_rows)) == 5
    )


def test_skips_document_far_larger_than_source_target(spark):
    docs_df = literal_table(
        spark,
        [(0, "web", 100_000), *((doc_id, "web", 10) for doc_id in range(1, 1_001))],
        SIZES_SCHEMA,
    )
    for seed in range(3):
        mixed_rows = mix_sources(
            docs_df,
            MixConfig([1], budget=0.08, seed=seed, priority=lambda size: size**0.1),
        ).collect()
        assert np.sum([row.taken for row in mixed_rows]) == pytest.approx(8_800, abs=5)


def test_empty_input_returns_no_rows(spark):
    assert (
        mix_sources(literal_table(spark, [], SIZES_SCHEMA), jobs.MIX_CONFIG).collect()
        == []
    )


def test_samples_documents_with_lowest_pareto_rank(spark):
    sizes = np.random.default_rng(0).integers(1, 400, 500)
    docs_df = literal_table(
        spark,
        [(doc_id, "web", int(size)) for doc_id, size in enumerate(sizes)],
        SIZES_SCHEMA,
    )
    hash_col = F.xxhash64(F.lit(0), "doc_id", "size")
    mixed_df = mix_sources(docs_df, MixConfig([1], budget=1.4)).select(
        "doc_id", "copies", hash_col
    )
    _, copies, hashes = np.array(sorted(mixed_df.collect())).T
    uniform = hashes.astype(np.uint64) / 2.0**64
    remaining_budget = 0.4 * sizes.sum()
    inclusion_probs = (
        remaining_budget * np.log1p(sizes) / (sizes * np.log1p(sizes)).sum()
    )
    ranked_ids = np.argsort(
        uniform / (1 - uniform) / (inclusion_probs / (1 - inclusion_probs))
    )
    within_budget = np.cumsum(sizes[ranked_ids]) <= remaining_budget
    selected_ids = ranked_ids[within_budget]
    overflow_ids = ranked_ids[~within_budget]
    assert (
        set(copies[selected_ids]) == {2}
        and (copies[overflow_ids] - 1) @ sizes[overflow_ids] <= sizes[overflow_ids[0]]
    )
