import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_TEXTS, prose, read_table_rows
from trailmill.llm import jobs
from trailmill.llm.cuckoo_filter import (
    CuckooFilter,
    FilterOverflow,
    flag_probable_duplicates,
)
from trailmill.llm.exact_dedup import DedupIndex, exact_duplicates
from trailmill.schemas import literal_table


def table(spark, rows):
    return literal_table(spark, rows, "doc_id bigint, text string")


def reference_duplicates(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append(
            (-len(text or ""), doc_id is None, doc_id)
        )
    return Counter(
        (
            doc_id,
            min(group)[2],
            len(group),
            doc_id == min(group)[2],
            sha256(content.encode()).hexdigest(),
        )
        for content, group in groups.items()
        for _, _, doc_id in group
    )


def random_keys(count):
    return np.random.default_rng(count).integers(-(2**63), 2**63, count)


def test_cuckoo_filter_supports_insert_lookup_and_delete():
    keys = random_keys(50_000)
    cuckoo_filter = CuckooFilter.from_bytes(
        CuckooFilter.of(keys[:30_000]).to_bytes(), 16
    )
    cuckoo_filter.insert(keys[30_000:])
    cuckoo_filter.delete(keys[::2])
    assert (
        cuckoo_filter.contains(keys[1::2]).all()
        and cuckoo_filter.contains(keys[::2]).mean() < 0.001
    )
    assert np.count_nonzero(cuckoo_filter.nests) == 25_000
    with pytest.raises(KeyError):
        cuckoo_filter.delete(keys[::2])
    with pytest.raises(FilterOverflow):
        cuckoo_filter.insert(random_keys(70_000))


@pytest.mark.parametrize("bits", [4, 16])
def test_growing_filter_has_no_false_negatives(bits):
    keys = np.random.default_rng(0).choice(random_keys(20_000), 40_000)
    unflagged_keys = keys[~flag_probable_duplicates(keys, bits)]
    assert (
        len(set(unflagged_keys))
        == len(unflagged_keys)
        >= (0.999 if bits == 16 else 0.5) * len(set(keys))
    )


def test_sample_matches_reference_duplicates(spark, sample_dir):
    rows = [
        (doc["doc_id"], doc["text"]) for doc in read_table_rows(sample_dir, "documents")
    ]
    assert Counter(
        jobs.exact_copies(spark, sample_dir).collect()
    ) == reference_duplicates(rows)


def test_handles_edge_case_rows_long_texts_and_large_duplicate_groups(spark):
    long_text = prose(0, 400_000)
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                "o n e",
                "on e ",
                "one\xa0",
                long_text,
                f"{long_text} ",
                f"{long_text}!",
                *["crowd"] * 2_000,
            ]
        )
    )
    rows += [
        (None, "o\tn\re"),
        (None, "nameless"),
        (3, "one"),
        (3, "another of that id"),
        *[(-1, "twice")] * 2,
    ]
    docs = (
        table(spark, rows)
        .repartition(7)
        .withColumns(dict.fromkeys(["key", "digest", "row_key"], F.lit("?")))
    )
    assert Counter(exact_duplicates(docs).collect()) == reference_duplicates(rows)
    assert exact_duplicates(table(spark, [])).collect() == []


def test_index_tracks_inserts_and_deletes_despite_false_positives_and_overflow(
    spark, tmp_path
):
    rng, index, active_rows, sizes = (
        random.Random(0),
        DedupIndex.empty(spark, bucket_rows=400, fingerprint_bits=4),
        [],
        [],
    )
    for batch_id, batch_size in enumerate([60, 1_200, 900]):
        new_rows = [
            (
                10_000 * batch_id + n,
                f"text{' ' * rng.randrange(3)}{rng.randrange(1_500)}",
            )
            for n in range(batch_size)
        ]
        deleted_ids = {
            doc_id for doc_id, _ in rng.sample(active_rows + new_rows, batch_size // 3)
        } | {-1}
        active_rows = [
            row for row in active_rows + new_rows if row[0] not in deleted_ids
        ]
        index = index.insert(table(spark, new_rows)).delete(
            literal_table(spark, list(zip(deleted_ids)), "doc_id bigint")
        )
        index = index.save(str(tmp_path / str(batch_id)))
        assert Counter(index.duplicates().collect()) == reference_duplicates(
            active_rows
        )

        filters = {
            bucket: CuckooFilter.from_bytes(slots, 4)
            for bucket, slots in index.filters.collect()
        }
        contents = index.contents.collect()
        assert sorted(row.content for row in contents) == sorted(
            {text.replace(" ", "") for _, text in active_rows}
        )
        assert all(
            filters[row.bucket].contains(np.array([row.key])) for row in contents
        )
        assert sum(
            np.count_nonzero(bucket_filter.nests) for bucket_filter in filters.values()
        ) == len(contents)
        sizes.append((index.buckets, len(filters[0].nests)))
    assert sizes[0][0] == sizes[1][0] < sizes[2][0] and sizes[0][1] < sizes[1][1]
