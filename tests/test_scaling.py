"""Tests that the utilities for splitting large groups match their naive equivalents."""

import itertools
import random
from collections import defaultdict
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import brute_force
from tests.comparing import assert_same_rows
from trailmill.scaling import crowds, intervals, scratch
from trailmill.scaling.components import connected_components
from trailmill.scaling.concurrent import run_concurrently
from trailmill.scaling.joins import join_salted
from trailmill.scaling.numbering import with_offset
from trailmill.scaling.overlaps import find_longest_overlaps
from trailmill.scaling.paths import shortest_path_costs
from trailmill.scaling.sequences import OrderedGroups
from trailmill.session import session_settings
from trailmill.settings import MAX_ROWS_PER_KEY, MAX_GROUP_ROWS
from trailmill.sources import folders

positions = st.lists(
    st.tuples(st.floats(-90, 90), st.floats(-180, 180)), min_size=1, max_size=12
)


def test_small_groups_are_not_split(spark):
    assert not OrderedGroups.measure(
        spark.range(100).withColumn("key", F.col("id") % 2), ["key"], "id"
    ).is_split


def test_window_operations_are_correct_across_multilevel_splits(spark):
    rng = random.Random(5)
    rows = [
        (rng.choice("aaab"), row_id, rng.choice([None, 1, 5]))
        for row_id in sorted(rng.sample(range(-60, 60), 70))
    ]
    df = spark.createDataFrame(rows, "key string, id bigint, value int")
    with session_settings(spark, {MAX_GROUP_ROWS.key: 6}):
        ordered_groups = OrderedGroups.measure(df, ["key"], "id")
    assert ordered_groups.blocks.is_split

    groups = [[row for row in rows if row[0] == key] for key in "ab"]

    def build_expected(window_fn):
        return [
            (*row, value)
            for group in groups
            for row, value in zip(group, window_fn([row[2] for row in group]))
        ]

    assert_same_rows(
        ordered_groups.with_previous(df, ["value"]).collect(),
        build_expected(lambda values: [None, *values]),
    )
    assert_same_rows(
        ordered_groups.with_next(df, ["value"]).collect(),
        build_expected(lambda values: [*values[1:], None]),
    )
    assert_same_rows(
        ordered_groups.with_position(df, "n").collect(),
        build_expected(lambda _: itertools.count(1)),
    )
    running_sums = ordered_groups.with_running_sum(
        df, "sum", F.coalesce("value", F.lit(0))
    ).collect()
    assert_same_rows(
        running_sums,
        build_expected(
            lambda values: itertools.accumulate(value or 0 for value in values)
        ),
    )


def test_chunks_are_filled_to_limit_with_requested_overlap(spark, tight_limits):
    df = spark.range(0, 700, 10).withColumn("key", F.lit("a"))
    chunks_df = OrderedGroups.measure(df, ["key"], "id").pieces(df, before=2, after=1)
    chunk_stats = (
        chunks_df.groupBy("piece")
        .agg(F.min("id"), F.max("id"), F.count_if("is_own"))
        .collect()
    )
    assert_same_rows(
        chunk_stats, [(0, 0, 320, 32), (1, 300, 640, 32), (2, 620, 690, 6)]
    )


def test_udf_receives_complete_chunks_when_aqe_broadcasts_upstream_join(spark):
    df = spark.range(0, 600, numPartitions=6).withColumn("key", F.col("id") % 3)
    ordered_groups = OrderedGroups.measure(df, ["key"], "id")
    aqe_broadcast_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.autoBroadcastJoinThreshold": 1000,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }

    def compute_chunk_sizes(pdf, start_offsets):
        return pd.DataFrame({"size": np.diff(start_offsets, append=len(pdf))})

    with session_settings(spark, aqe_broadcast_conf):
        joined_df = df.join(spark.range(3).toDF("key"), "key")
        assert_same_rows(
            ordered_groups.map_pieces(
                joined_df, compute_chunk_sizes, "size bigint"
            ).collect(),
            [(200,)] * 3,
        )


def test_offsets_continue_across_partitions(spark):
    df = spark.range(500).select(
        (499 - F.col("id")).alias("key"), (F.col("id") % 4).alias("weight")
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        unweighted, weighted = (
            sorted(with_offset(df, "offset", ["key"], weight_col).collect())
            for weight_col in (None, "weight")
        )
    assert [row.offset for row in unweighted] == list(range(500))
    assert [row.offset for row in weighted] == [
        0,
        *itertools.accumulate(row.weight for row in weighted),
    ][:-1]


def test_connected_components_on_chain_star_and_pair_graphs(spark, tight_limits):
    chain = random.Random(2).sample(range(300), 300)
    edges = [
        *itertools.pairwise(chain),
        *((1000, leaf) for leaf in range(900, 1000)),
        (2000, 2001),
        (2001, 2000),
    ]
    neighbours = defaultdict(list)
    for a, b in edges:
        neighbours[a].append(b)
        neighbours[b].append(a)
    actual = connected_components(
        spark.createDataFrame([*edges, (5000, 5000)], "a bigint, b bigint")
    ).collect()
    assert_same_rows(
        actual, brute_force.components(set(neighbours), neighbours).items()
    )


def test_shortest_path_can_leave_and_reenter_shard(spark, tight_limits):
    edges = [
        (0, 1, 100),
        (0, 10, 1),
        (10, 20, 1),
        (20, 30, 1),
        (30, 1, 1),
        (1, 2, 1),
        (2, 11, 1),
        (10, 11, 50),
    ]
    edges_df = spark.createDataFrame(
        [*edges, (40, 0, 1)] * 2, "tail bigint, head bigint, cost bigint"
    )
    costs_df = shortest_path_costs(
        edges_df,
        F.lit(0).cast("bigint"),
        lambda node_col: F.floor(F.col(node_col) / 10),
    )
    assert dict(costs_df.collect()) == {0: 0, 10: 1, 20: 2, 30: 3, 1: 4, 2: 5, 11: 6}


def test_skewed_self_join_emits_each_pair_once(spark, tight_limits):
    df = spark.range(40).select(
        (F.col("id") < 37).alias("slot"), F.col("id").alias("member")
    )
    pairs = (
        crowds.meetings(df, ["slot"], "member").select("a.member", "b.member").collect()
    )
    assert_same_rows(
        pairs,
        [
            *itertools.combinations(range(37), 2),
            *itertools.combinations(range(37, 40), 2),
        ],
    )


def test_interval_pruning_bounds_overlap_and_preserves_minimum_rank(spark):
    rng = random.Random(4)
    input_rows = [
        ("u", *sorted(rng.choices(range(-200, 200), k=2)), rank) for rank in range(3000)
    ]
    df = spark.createDataFrame(
        input_rows, "key string, start bigint, end bigint, rank bigint"
    )
    pruned_rows = intervals.prune_intervals_by_rank(df, ["key"], "rank").collect()
    for instant in range(-201, 201):
        ranks = [row.rank for row in pruned_rows if row.start <= instant <= row.end]
        assert min(ranks, default=None) == next(
            (rank for _, start, end, rank in input_rows if start <= instant <= end),
            None,
        )
        assert len(ranks) <= 12


@pytest.mark.parametrize("crowd_limit", [10_000, 150, 3])
def test_longest_overlaps_with_all_pairs_and_sweep_line_strategies(spark, crowd_limit):
    rng = random.Random(9)

    def generate_intervals(count):
        starts = enumerate(rng.choices(range(-300, 300), k=count))
        return [
            (rng.choice("aab"), n, start, start + rng.choice([1, 2, 7, 32, 45, 90]))
            for n, start in starts
        ]

    queries = [*generate_intervals(400), ("a", -1, -(2**35), 2**37)]
    candidates = generate_intervals(120)
    dfs = (
        spark.createDataFrame(rows, "key string, id int, start bigint, end bigint")
        for rows in (queries, candidates)
    )
    with session_settings(spark, {MAX_ROWS_PER_KEY.key: crowd_limit}):
        actual = (
            find_longest_overlaps(*dfs, ["key"])
            .select("id", "offer.id", "overlap")
            .collect()
        )
    expected = []
    for key, query_id, start, end in queries:
        negated_overlap, candidate_id = min(
            (max(start, a) - min(end, b), n) for k, n, a, b in candidates if k == key
        )
        expected += (
            [(query_id, candidate_id, -negated_overlap)] if negated_overlap < 0 else []
        )
    assert_same_rows(actual, expected)


def test_sharded_join_matches_standard_join(spark, tight_limits):
    left_df = spark.range(30).selectExpr("least(id % 9, 3) AS slot", "id div 2 AS left")
    right_df = spark.range(20).selectExpr("greatest(id % 5, 2) AS slot", "id AS right")
    assert_same_rows(
        crowds.crowd_join(left_df, right_df, ["slot"]).collect(),
        left_df.join(right_df, "slot").collect(),
    )


def test_run_concurrently_raises_after_other_actions_finish(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(lambda: 1 / 0, lambda: results.append(spark.range(3).count()))
    assert results == [3]


def session_stub(master, conf):
    sc = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    sc.getLocalProperty = lambda name: None
    return SimpleNamespace(sparkContext=sc, conf=conf)


def test_scratch_folder_is_under_configured_checkpoint_dir():
    cluster_session = session_stub("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    assert scratch.scratch_folder(cluster_session, "tables").startswith(
        "hdfs:///shared/trailmill-tables-"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(session_stub(master, {}))


def test_scratch_context_deletes_only_its_own_tables_on_exit(spark):
    persistent_df = scratch.materialize_to_parquet(spark.range(3), "lasting")
    with pytest.raises(ConnectionError), scratch.scratch_tables(
        spark, "passing"
    ) as materialize:
        temp_files = materialize(spark.range(5)).inputFiles()
        raise ConnectionError("made-up crash")
    assert temp_files and not any(folders.exists(spark, path) for path in temp_files)
    assert persistent_df.count() == 3


def test_salted_join_preserves_rows_and_spreads_hot_key_across_partitions(spark):
    skewed_df = spark.range(9_000).withColumn(
        "key", F.when(F.col("id") % 3 > 0, -1).otherwise(F.col("id") % 50)
    )
    counts_df = skewed_df.filter("key != 7").groupBy("key").count()
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.enabled": False,
    }
    with session_settings(
        spark, {**shuffle_join_conf, "spark.sql.shuffle.partitions": 16}
    ):
        joined_df = join_salted(skewed_df, counts_df, "key", "count", "left")
        rows = joined_df.select("key", "id", "count", F.spark_partition_id()).collect()
    assert_same_rows(
        [row[:3] for row in rows], skewed_df.join(counts_df, "key", "left").collect()
    )
    assert len({partition for key, _, _, partition in rows if key == -1}) > 6
