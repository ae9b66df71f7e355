"""Tests for the conversation prefix trie. All chat turns are synthetic."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from trailmill.llm.prefix_trie import Skeleton, build_prefix_trie, with_ending_digests
from trailmill.schemas import literal_table

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def reference_trie(conversations):
    members = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
            if depth:
                children[tuple(turns[: depth - 1])].add(tuple(turns[:depth]))
    leaf_counts, saved_tokens, rows = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        conv_ids, child_nodes = members[node], children[node]
        leaf_counts[node] = sum(leaf_counts[child] for child in child_nodes) or 1
        saved_tokens[node] = (len(conv_ids) - 1) * len(
            node[-1][1] if node else ""
        ) + sum(saved_tokens[child] for child in child_nodes)
        ending_ids = ",".join(
            str(conv_id)
            for conv_id in conv_ids
            if len(conversations[conv_id]) == len(node)
        )
        parent = members[node[:-1]][0] if node else None
        digest = sha256(ending_ids.encode()).hexdigest()
        rows.append(
            (
                conv_ids[0],
                len(node),
                parent,
                len(conv_ids),
                len(child_nodes),
                leaf_counts[node],
                saved_tokens[node],
                digest,
            )
        )
    return sorted(rows)


def run_prefix_trie(spark, conversations, **options):
    rows = [
        (conv_id, 3 * turn - 5, *message)
        for conv_id, turns in conversations.items()
        for turn, message in enumerate(turns)
    ]
    conv_ids_df = literal_table(spark, list(zip(conversations)), "conv_id bigint")
    return build_prefix_trie(
        literal_table(spark, rows[::-1], TURNS_SCHEMA), conv_ids_df, **options
    )


@pytest.mark.parametrize(
    "options", [{}, {"shard_turns": 1}, {"shard_turns": 1, "band_turns": 2}]
)
def test_trie_matches_reference_across_shard_and_band_sizes(
    spark, tight_limits, options
):
    rng = random.Random(1)
    messages = [
        ("user", "hello"),
        ("assistant", "hello"),
        ("user", "naïve 😀"),
        ("", ""),
    ]
    conversations = {
        7 * n - 900: rng.choices(messages, [6, 2, 1, 1], k=rng.randrange(9))
        for n in range(600)
    }
    conversations |= {10_000 + n: messages[:3] for n in range(300)}
    conversations |= {20_000 + n: messages * 20 + messages[n:] for n in range(5)}
    trie = run_prefix_trie(spark, conversations, **options)
    assert sorted(with_ending_digests(trie).collect()) == reference_trie(conversations)
    member_lists = [row.members for row in trie.endings.collect()]
    assert sorted(sum(member_lists, [])) == sorted(conversations) and max(
        map(len, member_lists)
    ) <= (16 if options else 300)


def test_handles_nulls_duplicates_long_texts_and_conflicting_columns(spark):
    long_text = "x" * 2_000_000
    rows = [
        (1, None, None, None),
        (1, 0, "a", long_text),
        (1, 0, "a", long_text),
        (2, 4, "", ""),
        (2, 9, "a", long_text),
    ]
    rows += [(3, 0, "ab", "c"), (4, 0, "a", "bc"), (None, 0, "a", "nobody's")]
    turns_df = literal_table(spark, rows, TURNS_SCHEMA).withColumns(
        dict.fromkeys(["depth", "step", "block", "path"], F.lit("?"))
    )
    expected = {
        1: [("", ""), ("a", long_text), ("a", long_text)],
        2: [("", ""), ("a", long_text)],
        3: [("ab", "c")],
        4: [("a", "bc")],
    }
    assert sorted(
        with_ending_digests(build_prefix_trie(turns_df)).collect()
    ) == reference_trie(expected)


def test_orders_tied_turns_deterministically_and_accepts_custom_size(spark):
    rows = [
        (1, 0, "user", "one two"),
        (1, 0, "user", "three"),
        (2, 5, "user", "three"),
        (2, 5, "user", "one two"),
    ]
    nodes = build_prefix_trie(
        literal_table(spark, rows, TURNS_SCHEMA), size=F.size(F.split("text", " "))
    ).nodes.collect()
    assert [node.n_convs for node in nodes] == [2, 2, 2] and max(
        node.saved_tokens for node in nodes
    ) == 3


def test_empty_input_returns_no_nodes_and_empty_conversations_return_only_root(spark):
    assert with_ending_digests(run_prefix_trie(spark, {})).collect() == []
    assert with_ending_digests(
        run_prefix_trie(spark, {10: [], 9: []})
    ).collect() == reference_trie({9: [], 10: []})


def test_splitters_share_nodes_for_common_prefixes():
    a, b, c = (bytes(23) + bytes([last_byte]) for last_byte in range(3))
    skeleton = Skeleton.of([(a + b, 1), (a + b, 2), (a + b + c, 0), (a + c, 0)])
    assert [nodes.tolist() for nodes in skeleton.nodes] == [
        [0, 1],
        [0, 1],
        [0, 1, 2],
        [0, 3],
    ]
