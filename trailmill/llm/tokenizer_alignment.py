"""Align two tokenizers over a corpus, for model distillation or embedding transfer.

Documents are deduplicated with a shuffle on their full text, so each distinct text is tokenized and aligned only once.
Its token id pairs are weighted by its number of copies, and its metrics are joined back to all matching documents.
"""

from collections.abc import Callable, Iterator
from dataclasses import replace
from functools import partial
from hashlib import sha256
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailmill.llm.texts import slice_batches, sanitize_text, with_struct_fields
from trailmill.llm.token_groups import ID_BITS, AlignedTexts, Vocabulary, align
from trailmill.scaling.joins import join_salted
from trailmill.scaling.scratch import Materializer, materialize, scratch_tables

# Bytes of text per slice when tokenizing distinct words and when expanding links, respectively.
_TOKENIZED_BYTES, _LINKED_BYTES = 8 << 20, 1 << 20
_SIZE_COLUMNS = ("n_a", "n_b", "n_groups", "n_links")
_SCORE_COLUMNS = ("n_best", "count_sum")
_PAIRS_SCHEMA = "pairs array<bigint>, links array<int>"


class AlignmentView(NamedTuple):
    """An output column holding each text's token groups, or a value derived from them."""

    name: str
    type: str
    derive: Callable[[AlignedTexts], pa.Array]


class Alignment(NamedTuple):
    """Per-document metrics (``documents``) and token ``pairs`` as ``(a_id, b_id, documents, is_best)``."""

    documents: DataFrame
    pairs: DataFrame


def _group_digests(texts: AlignedTexts) -> pa.Array:
    id_strings = (
        pc.binary_join(ids.cast(pa.list_(pa.string())), ",")
        for ids in texts.groups.values.flatten()
    )
    groups = pa.ListArray.from_arrays(
        texts.groups.offsets, pc.binary_join_element_wise(*id_strings, "|")
    )
    serialized = pc.binary_join(texts.of_words(pc.binary_join(groups, ";")), ";")
    return pa.array(
        (
            sha256(buffer).hexdigest() if (buffer := text.as_buffer()) else ""
            for text in serialized
        ),
        pa.string(),
    )


GROUPS = AlignmentView(
    "groups",
    "array<struct<a_ids: array<int>, b_ids: array<int>>>",
    lambda texts: texts.joined(texts.groups),
)
# SHA-256 of the groups serialized as "a1,a2|b1;a3|b2,b3", or an empty string if the text has no groups.
GROUP_DIGESTS = AlignmentView("groups_sha256", "string", _group_digests)


def align_tokenizers(
    docs: DataFrame,
    a_path: str,
    b_path: str,
    view: AlignmentView = GROUPS,
    max_broadcast_pairs: int = 2_000_000,
) -> Alignment:
    """Align the output of two tokenizers on each row's full ``text``, prefixed with a space.

    Each path points to a byte-level JSON tokenizer or a SentencePiece model and is read on the driver. Special token
    strings are treated as plain text. Boundaries shared by both tokenizers split the tokens into *groups*, and two
    overlapping tokens form a *link*. Each linked id pair has a document frequency, and ``is_best`` marks the most
    frequent pairs for each first id, including ties. Each document has its ``doc_id``, ``n_a``, ``n_b``, ``n_groups``,
    ``n_links``, ``n_best`` (links of best pairs), ``count_sum`` (frequencies summed over its links) and the ``view``.

    The ``max_broadcast_pairs`` most frequent pairs are broadcast, at 17 bytes each, and the rest are joined.

    Texts that are null, empty or do not round-trip exactly through both tokenizers have no tokens and zero metrics.
    Long texts are not truncated. Every row counts as a document, including duplicates and rows with a null id. Other
    columns are ignored. Empty input produces no documents and no pairs.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), sanitize_text())
    align_partition = partial(
        _align_batches,
        definitions=[Path(path).read_bytes() for path in (a_path, b_path)],
        view=view,
    )
    sizes_ddl = ", ".join(f"{name} bigint" for name in _SIZE_COLUMNS)
    schema = f"digest binary, copies bigint, {sizes_ddl}, {_PAIRS_SCHEMA}, {view.name} {view.type}"
    distinct_texts = texts.groupBy("text").agg(
        _text_digest(), F.count("*").alias("copies")
    )
    with scratch_tables(docs.sparkSession, "alignment") as materialize_temp:
        aligned = materialize_temp(distinct_texts.mapInArrow(align_partition, schema))
        weighted_pairs = aligned.select(F.explode("pairs").alias("pair"), "copies")
        pair_counts = weighted_pairs.groupBy("pair").agg(
            F.sum("copies").alias("documents")
        )
        # Each window partition is bounded by the size of the second vocabulary.
        max_count = F.max("documents").over(
            Window.partitionBy(F.shiftright("pair", ID_BITS))
        )
        pairs = materialize(
            pair_counts.withColumn("is_best", F.col("documents") == max_count)
        )
        metrics = materialize(
            _with_scores(aligned, pairs, max_broadcast_pairs, materialize_temp)
        )
    documents = join_salted(
        texts.select("doc_id", _text_digest()), metrics, "digest", "copies"
    )
    id_columns = F.shiftright("pair", ID_BITS).alias("a_id"), (
        F.col("pair") % (1 << ID_BITS)
    ).alias("b_id")
    pairs = pairs.select(*id_columns, "documents", "is_best")
    return Alignment(
        documents.select("doc_id", *_SIZE_COLUMNS, *_SCORE_COLUMNS, view.name), pairs
    )


def _text_digest() -> Column:
    return F.unhex(F.sha2("text", 256)).alias("digest")


def _align_batches(
    batches: Iterator[pa.RecordBatch], definitions: list[bytes], view: AlignmentView
) -> Iterator[pa.RecordBatch]:
    vocabs = None
    for batch in slice_batches(batches, _TOKENIZED_BYTES):
        vocabs = vocabs or [Vocabulary.load(definition) for definition in definitions]
        aligned, offset = align(batch["text"], *vocabs), 0
        counts = *aligned.token_counts, *(
            lists.value_lengths().to_numpy()
            for lists in (aligned.groups, aligned.links)
        )
        metrics = pa.record_batch(
            {
                **dict(zip(_SIZE_COLUMNS, map(aligned.total, counts))),
                "view": view.derive(aligned),
            }
        )
        for chunk in slice_batches([batch], _LINKED_BYTES):
            links = replace(
                aligned, words=aligned.words.slice(offset, len(chunk))
            ).joined(aligned.links)
            *sizes, view_column = metrics.slice(offset, len(chunk)).columns
            columns = [
                chunk["digest"],
                chunk["copies"],
                *sizes,
                *_distinct_pairs(links),
                view_column,
            ]
            yield pa.record_batch(
                columns,
                names=["digest", "copies", *_SIZE_COLUMNS, "pairs", "links", view.name],
            )
            offset += len(chunk)


def _distinct_pairs(links: pa.ListArray) -> list[pa.ListArray]:
    """Return each text's distinct pairs and their link counts within that text."""
    keys = (
        pc.list_parent_indices(links).to_numpy() << 2 * ID_BITS
        | links.values.to_numpy()
    )
    keys, counts = np.unique(keys, return_counts=True)
    offsets = np.searchsorted(keys, np.arange(len(links) + 1) << 2 * ID_BITS).astype(
        np.int32
    )
    return [
        pa.ListArray.from_arrays(offsets, values)
        for values in (keys % (1 << 2 * ID_BITS), counts.astype(np.int32))
    ]


def _with_scores(
    aligned: DataFrame,
    pairs: DataFrame,
    max_broadcast_pairs: int,
    materialize_temp: Materializer,
) -> DataFrame:
    """Replace each text's pairs with its scores. The most frequent pairs are broadcast to avoid hot join keys."""
    can_broadcast_all = pairs.count() <= max_broadcast_pairs
    top_pairs = (
        pairs
        if can_broadcast_all
        else pairs.orderBy(F.desc("documents"), "pair").limit(max_broadcast_pairs)
    ).toArrow()
    lookup = aligned.sparkSession.sparkContext.broadcast(top_pairs.sort_by("pair"))

    @F.arrow_udf(f"struct<n_best: bigint, count_sum: bigint, {_PAIRS_SCHEMA}>")
    def compute_scores(text_pairs: pa.Array, link_counts: pa.Array) -> pa.Array:
        starts = range(0, len(link_counts), 512)
        return pa.concat_arrays(
            [
                _lookup_scores(
                    text_pairs.slice(i, 512), link_counts.slice(i, 512), lookup.value
                )
                for i in starts
            ]
        )

    scored = with_struct_fields(aligned, compute_scores("pairs", "links"))
    if not can_broadcast_all:
        scored = materialize_temp(scored)
        rare_pairs = scored.select(
            "digest", F.inline(F.arrays_zip(F.col("pairs").alias("pair"), "links"))
        )
        rare_pairs = rare_pairs.join(pairs, "pair")
        weights = {
            "n_best": F.col("is_best").cast("bigint"),
            "count_sum": F.col("documents"),
        }
        rare_scores = rare_pairs.groupBy("digest").agg(
            *(
                F.sum(F.col("links") * weights[n]).alias(f"rare_{n}")
                for n in _SCORE_COLUMNS
            )
        )
        totals = {
            name: F.col(name) + F.coalesce(f"rare_{name}", F.lit(0))
            for name in _SCORE_COLUMNS
        }
        scored = scored.join(rare_scores, "digest", "left").withColumns(totals)
    return scored.drop("pairs", "links")


def _lookup_scores(
    pairs: pa.ListArray, link_counts: pa.ListArray, lookup: pa.Table
) -> pa.StructArray:
    """Score each text against the sorted lookup table, returning its scores and any unmatched pairs."""
    lookup_keys, doc_counts, is_best = (column.to_numpy() for column in lookup.columns)
    keys = pairs.flatten().to_numpy()
    counts = link_counts.flatten().to_numpy()
    offsets = pairs.offsets.to_numpy() - pairs.offsets[0].as_py()
    indices = np.searchsorted(lookup_keys, keys)
    is_matched = np.append(lookup_keys, -1)[indices] == keys

    def cumsum_at_offsets(values: np.ndarray) -> np.ndarray:
        return np.append(0, np.cumsum(values, dtype=np.int64))[offsets]

    scores = (
        np.diff(cumsum_at_offsets(np.append(weights, 0)[indices] * counts * is_matched))
        for weights in (is_best, doc_counts)
    )
    unmatched = (
        pa.ListArray.from_arrays(
            cumsum_at_offsets(~is_matched).astype(np.int32), values[~is_matched]
        )
        for values in (keys, counts)
    )
    return pa.StructArray.from_arrays(
        [*scores, *unmatched], [*_SCORE_COLUMNS, "pairs", "links"]
    )
