import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_id,
    replace_random_words,
    connected_components,
    prose,
    read_table_rows,
    create_texts_df,
)
from trailmill.llm import jaccard_join as join_module
from trailmill.llm import jobs
from trailmill.llm.count_tree import CountTree, build_count_vectors
from trailmill.llm.jaccard_join import drop_near_duplicates, jaccard_join
from trailmill.schemas import literal_table
from trailmill.session import session_settings
from trailmill.settings import MAX_BROADCAST_ROWS, MAX_TASK_EDGES

DOCUMENTS_SCHEMA = "doc_id bigint, text string"


def all_pairs_join(texts, width, threshold):
    def build_shingles(text):
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        return {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, bool(words)))
        }

    def is_similar(a, b):
        overlap = len(a & b)
        return (
            overlap and Fraction(overlap, len(a) + len(b) - overlap) >= min_similarity
        )

    shingle_sets = {doc_id: build_shingles(text) for doc_id, text in texts.items()}
    min_similarity = Fraction(str(threshold))
    edges = [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if is_similar(shingle_sets[a], shingle_sets[b])
    ]
    degrees = Counter(node for edge in edges for node in edge)
    component_ids = connected_components(shingle_sets, edges)
    return {
        doc_id: (
            doc_id,
            len(shingles),
            degrees[doc_id],
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id, shingles in shingle_sets.items()
    }


def generate_edge_case_texts():
    rng = random.Random(0)
    shared_passage = prose("passage", 120)
    chain_words = prose("chain", 400).split()
    tokens = [f"n{number}" for number in range(300)]
    return [
        *EDGE_CASE_TEXTS,
        *(
            replace_random_words(prose("crowd", 150), seed, seed % 5)
            for seed in range(120)
        ),
        *(f"{prose(seed, seed)} {shared_passage}" for seed in range(60)),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 4)),
        *(
            " ".join(tokens[:length])
            for length in [*range(1, 30), 92, 102, 124, 132, 146, 164, 260, 290]
        ),
        *(" ".join(rng.choices("aAb", k=rng.randrange(1, 14))) for _ in range(120)),
        *(prose(seed, 40 + seed) for seed in range(100, 140)),
    ]


@pytest.mark.parametrize("width, threshold", [(3, 0.9), (5, 0.8), (1, 0.5), (2, 1.0)])
def test_degrees_and_components_match_all_pairs_join(spark, width, threshold):
    texts = generate_edge_case_texts()
    result_df = jaccard_join(create_texts_df(spark, texts), width, threshold)
    assert index_by_id(result_df) == all_pairs_join(
        dict(enumerate(texts)), width, threshold
    )


def test_small_tiles_and_large_data_plans_match_all_pairs_join(spark):
    texts = generate_edge_case_texts()
    large_data_conf = {
        MAX_BROADCAST_ROWS.key: 0,
        MAX_TASK_EDGES.key: 100,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with session_settings(spark, large_data_conf):
        result_df = jaccard_join(
            create_texts_df(spark, texts), 3, 0.9, tile_shingles=9_000
        )
    assert index_by_id(result_df) == all_pairs_join(dict(enumerate(texts)), 3, 0.9)


@pytest.mark.parametrize("width, threshold", [(3, 0.9), (5, 0.8)])
def test_disabling_link_counts_preserves_components(spark, width, threshold):
    texts = generate_edge_case_texts()
    result_df = jaccard_join(
        create_texts_df(spark, texts),
        width,
        threshold,
        count_links=False,
        tile_shingles=5_000,
    )
    expected = all_pairs_join(dict(enumerate(texts)), width, threshold)
    assert index_by_id(result_df) == {
        doc_id: (*row[:2], *row[3:]) for doc_id, row in expected.items()
    }


def test_near_duplicate_cluster_is_deduplicated_with_linear_work(spark, monkeypatch):
    original_fn = join_module._seats
    tile_pair_counts = []

    def record_tile_pair_count(tiled_df, tile_pairs_df):
        tile_pair_counts.append(tile_pairs_df.count())
        return original_fn(tiled_df, tile_pairs_df)

    monkeypatch.setattr(join_module, "_seats", record_tile_pair_count)
    near_duplicates_df = create_texts_df(
        spark, [f"{prose(0, 200)} own{number}" for number in range(1_000)]
    )
    assert (
        jaccard_join(near_duplicates_df, count_links=False, tile_shingles=12_000)
        .filter("kept")
        .count()
        == 1
    )
    assert 100 < sum(tile_pair_counts) <= 200


def test_sample_duplicates_match_all_pairs_join(spark, sample_dir):
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_table_rows(sample_dir, "documents")
    }
    expected = {
        doc_id: row[:2] + row[3:]
        for doc_id, row in all_pairs_join(texts, 3, 0.9).items()
    }
    assert index_by_id(jobs.shingle_duplicates(spark, sample_dir)) == expected


def test_very_long_texts_are_compared_without_truncation(spark):
    prefix = prose(1, 150_000)
    suffix = prose(2, 250_000)
    texts = [
        f"{prefix} {suffix}",
        f"{prose(3, 5_000)} {prefix} {suffix}",
        f"{prefix} {prose(4, 250_000)}",
    ]
    result = index_by_id(
        jaccard_join(create_texts_df(spark, texts), tile_shingles=100_000)
    )
    assert [result[doc_id].component_id for doc_id in range(3)] == [0, 0, 2]


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "A B"),
        (None, "a b"),
        (None, None),
        (3, "c"),
        (3, "d"),
        (4, None),
        (5, None),
    ]
    docs_df = literal_table(spark, rows, DOCUMENTS_SCHEMA).withColumns(
        dict.fromkeys(["id", "size", "kept", "value"], F.lit("own"))
    )
    assert index_by_id(jaccard_join(docs_df)) == {
        None: (None, 1, 0, None, True),
        1: (1, 1, 1, 1, True),
        2: (2, 1, 1, 1, False),
        3: (3, 1, 0, 3, True),
        4: (4, 0, 0, 4, True),
        5: (5, 0, 0, 5, True),
    }
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(
        row.doc_id for row in deduplicated_df.filter("kept = 'own'").collect()
    ) == {None: 2, 1: 1, 3: 1, 4: 1, 5: 1}


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(literal_table(spark, [], DOCUMENTS_SCHEMA)).collect() == []


def test_count_tree_returns_exactly_the_pairs_whose_upper_bound_meets_threshold():
    rng = np.random.default_rng(0)
    hash_pools = rng.integers(0, 1 << 60, (12, 90))
    shingle_sets = [
        rng.choice(hash_pools[rng.integers(12)], rng.integers(60, 90), replace=False)
        for _ in range(700)
    ]
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    group_ids = rng.integers(0, 3, len(shingle_sets))
    vectors = build_count_vectors(np.concatenate(shingle_sets), sizes, group_ids)
    overlap_bounds = np.array(
        [np.minimum(vector[2:], vectors[:, 2:]).sum(axis=1) for vector in vectors]
    )
    expected = (5 * overlap_bounds >= 4 * (sizes[:, None] + sizes - overlap_bounds)) & (
        group_ids[:, None] == group_ids
    )
    actual = np.zeros(expected.shape, int)
    for probe_indices, candidate_indices in CountTree.load(vectors).candidates(
        vectors, Fraction(4, 5)
    ):
        np.add.at(actual, (probe_indices, candidate_indices), 1)
    assert (
        np.array_equal(actual, expected)
        and len(shingle_sets) < expected.sum() < 0.02 * expected.size
    )


def test_row_kept_for_duplicate_id_is_independent_of_input_order(spark):
    rows = [(1, prose(seed, 30), "own") for seed in range(5)] + [
        (2, prose(5, 30), None),
        *[(None, "a", "own")] * 2,
    ]
    input_dfs = (
        literal_table(spark, input_rows, "doc_id bigint, text string, row string")
        for input_rows in (rows, rows[::-1])
    )
    forward, backward = (
        sorted(drop_near_duplicates(docs_df).collect(), key=str)
        for docs_df in input_dfs
    )
    assert forward == backward and set(map(tuple, forward)) < set(rows)
    assert [row.doc_id for row in forward] == [1, 2, None, None]
