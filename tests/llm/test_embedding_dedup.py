import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import index_by_id, connected_components, read_table_rows
from trailmill.llm import embedding_dedup, jobs
from trailmill.llm.embedding_dedup import RecallAudit, embedding_near_duplicates
from trailmill.llm.small_world import SmallWorld
from trailmill.schemas import literal_table

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>"


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


@pytest.fixture(scope="module")
def planted():
    """Generate random vectors with pairs on both sides of the threshold, plus near- and exact-duplicate clusters."""
    rng = np.random.default_rng(0)
    base = unit(rng.standard_normal((2_500, 64)))
    perturbed = base[:600] + unit(rng.standard_normal((600, 64))) * rng.uniform(
        0.1, 0.4, (600, 1)
    )
    near_duplicates = base[600] + 0.2 * unit(rng.standard_normal((500, 64)))
    vectors = rng.permutation(
        np.vstack([base, 7 * perturbed, near_duplicates, np.tile(base[0], (300, 1))])
    )
    adjacency = unit(vectors) @ unit(vectors).T >= 0.95
    np.fill_diagonal(adjacency, False)
    return vectors, adjacency


def search(spark, vectors, **options):
    embeddings_df = literal_table(
        spark, list(enumerate(vectors.tolist())), EMBEDDINGS_SCHEMA
    )
    return (
        embedding_near_duplicates(embeddings_df, **options)
        .toArrow()
        .sort_by("vec_id")
        .to_pandas()
    )


def test_search_has_high_recall_and_no_false_positives(spark, planted):
    vectors, adjacency = planted
    result = search(spark, vectors)
    degrees = adjacency.sum(axis=1)
    assert (result.n_links <= degrees).all() and result.n_links.sum() % 2 == 0
    assert (result.n_links / degrees)[degrees > 0].mean() >= 0.99
    expected_components = connected_components(
        range(len(vectors)), np.argwhere(np.triu(adjacency)).tolist()
    )
    assert (
        result.component_id == result.vec_id.map(expected_components)
    ).mean() >= 0.998
    assert (
        result.component_id.map(expected_components)
        == result.vec_id.map(expected_components)
    ).all()
    assert (result.kept == (result.vec_id == result.component_id)).all()


def test_high_dimensional_vectors_use_smaller_shards_and_maintain_recall(
    spark, monkeypatch
):
    def build_with_size_check(shard):
        assert shard["value"].nbytes < 1.3 * shard_bytes
        return original_build(shard)

    shard_bytes = 2 << 20
    original_build = embedding_dedup._build_graph
    rng = np.random.default_rng(0)
    monkeypatch.setattr(embedding_dedup, "_build_graph", build_with_size_check)
    base = unit(rng.standard_normal((1_200, 1_024)))
    vectors = np.vstack(
        [base, base[:300] + 0.3 * unit(rng.standard_normal((300, 1_024)))]
    )
    expected_degrees = (unit(vectors) @ unit(vectors).T >= 0.95).sum(axis=1) - 1
    actual_degrees = search(spark, vectors, shard_bytes=shard_bytes).n_links
    assert (
        actual_degrees <= expected_degrees
    ).all() and actual_degrees.sum() >= 0.97 * expected_degrees.sum() > 500


def test_recall_audit_increases_beam_width_to_meet_target(spark, planted):
    vectors, adjacency = planted
    lenient, strict = (
        search(spark, vectors, audit=RecallAudit(target, first_beam=1))
        for target in (0, 0.97)
    )
    has_one_neighbour = adjacency.sum(axis=1) == 1
    assert lenient.audit_recall[0] < 0.9 and strict.audit_recall[0] >= 0.97
    assert (
        lenient.n_links[has_one_neighbour].mean()
        < 0.997
        <= strict.n_links[has_one_neighbour].mean()
    )


def test_search_is_exact_when_beam_width_equals_graph_size(planted):
    vectors = unit(planted[0][:600]).astype(np.float32)
    graph = SmallWorld.build(vectors)
    assert [len(layer) for layer in graph.layers] == [3, 38, 600]
    actual_pairs = sorted(
        pair
        for block in graph.within(vectors[:40], 0.3, beam=600)
        for pair in zip(*block)
    )
    assert actual_pairs == list(zip(*np.nonzero(vectors[:40] @ vectors.T >= 0.3)))


def test_handles_edge_case_vectors_and_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    rows = [
        *enumerate(invalid_vectors * 2, start=100),
        *[
            (1, [3.0, 4.0]),
            (1, [3.0, 4.0]),
            (2, [3.0, 4.0]),
            (3, [3e200, 4e200]),
            (4, [3e-200, 4e-200]),
        ],
        *[
            (5, [-3.0, -4.0]),
            (6, [3.0, 4.0, 0.0]),
            (7, [2.0]),
            (8, [5.0]),
            (None, [3.0, 4.0]),
            (None, None),
        ],
    ]
    df = literal_table(spark, rows, EMBEDDINGS_SCHEMA).withColumns(
        dict.fromkeys(["id", "value", "n_links"], F.lit("own"))
    )
    result = {
        key: row[1:3]
        for key, row in index_by_id(embedding_near_duplicates(df), "vec_id").items()
    }
    singletons = {key: (0, key) for key in [None, 5, 6, *range(100, 112)]}
    assert result == singletons | dict.fromkeys([1, 2, 3, 4], (3, 1)) | dict.fromkeys(
        [7, 8], (1, 7)
    )


def test_cosine_similarity_matches_at_threshold_but_not_below(spark):
    rows = [(1, [1.0, 0.0]), (2, [4.0, 3.0]), (3, [4.0, -3.000000001]), (4, [3.0, 4.0])]
    result = index_by_id(
        embedding_near_duplicates(
            literal_table(spark, rows, EMBEDDINGS_SCHEMA), threshold=0.8
        ),
        "vec_id",
    )
    assert {key: row[1:3] for key, row in result.items()} == {
        1: (1, 1),
        2: (2, 1),
        3: (0, 3),
        4: (1, 1),
    }


def test_empty_input_returns_no_rows(spark):
    assert (
        embedding_near_duplicates(literal_table(spark, [], EMBEDDINGS_SCHEMA)).collect()
        == []
    )


def test_sample_matches_brute_force_search(spark, sample_dir):
    rows = read_table_rows(sample_dir, "embeddings")
    vectors = unit(np.array([row["embedding"] for row in rows]))
    result = index_by_id(jobs.embedding_duplicates(spark, sample_dir), "vec_id")
    assert [result[row["vec_id"]].n_links for row in rows] == (
        (vectors @ vectors.T >= 0.95).sum(axis=1) - 1
    ).tolist()
