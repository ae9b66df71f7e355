"""A quality classifier: logistic regression on hashed word n-grams, trained by FTRL-Proximal (McMahan et al., 2013).

Each word yields three tokens: its lowercase form, its word shape, and a repetition indicator. Lowercase word n-grams
are counted once per text, so a few informative words can determine the score. Shape and repetition n-grams are
weighted by relative frequency, which detects low-quality text even when its words were not seen in training.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmill.llm.sampling import bounded_sample
from trailmill.llm.texts import (
    Words,
    chain_hashes,
    flatten_bytes,
    hash_strings,
    concat_ranges,
    slice_batches,
    sanitize_text,
    with_batch_columns,
)
from trailmill.scaling.scratch import materialize

HASH_BITS = 20


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL hyperparameters. ``alpha`` and ``beta`` set the per-coordinate learning rate; ``l1`` controls sparsity."""

    alpha: float = 4.0
    beta: float = 0.1
    l1: float = 0.1
    l2: float = 0.002
    epochs: int = 5

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute regularised weights from the accumulated adjusted gradients ``z`` and squared gradients ``n``."""
        return (np.clip(z, -self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2
        )

    def fit(self, examples: list[tuple[np.ndarray, np.ndarray, int]]) -> np.ndarray:
        """Fit and return the weights, with one update per ``(indices, values, label)`` example per epoch."""
        z, n = np.zeros((2, 1 << HASH_BITS))
        rng = np.random.default_rng(0)
        for _ in range(self.epochs):
            for example_index in rng.permutation(len(examples)):
                indices, values, label = examples[example_index]
                active_z, active_n = z[indices], n[indices]
                weights = self.weights(active_z, active_n)
                gradient = (_sigmoid(weights @ values) - label) * values
                n[indices] = updated_n = active_n + gradient**2
                z[indices] = (
                    active_z
                    + gradient
                    - (np.sqrt(updated_n) - np.sqrt(active_n)) / self.alpha * weights
                )
        return self.weights(z, n)


def train_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 40_000,
    shard_rows: int = 4_000,
    ftrl: FtrlConfig = FtrlConfig(),
) -> np.ndarray:
    """Train on docs ``(doc_id, text)`` and labels ``(doc_id, label)``, and return ``2 ** HASH_BITS`` weights.

    At most ``max_training_rows`` labels are used, hash-partitioned into shards of about ``shard_rows`` rows. Each shard
    is trained independently and the weights are averaged. The result does not depend on the input partitioning.

    Labels other than 0 and 1, null ids and labels without a matching document are ignored. Rows are deduplicated, but
    conflicting labels are both kept. Null text is treated as empty. With no training examples, all weights are 0.
    """
    valid_labels = labels.select("doc_id", "label").filter(F.col("label").isin(0, 1))
    sample = materialize(bounded_sample(valid_labels, max_training_rows))
    num_shards = max(math.ceil(sample.count() / shard_rows), 1)
    examples = docs.select("doc_id", sanitize_text()).join(
        F.broadcast(sample), "doc_id"
    )
    sharded = examples.withColumn(
        "shard", F.pmod(F.xxhash64("doc_id"), F.lit(num_shards))
    ).repartition(num_shards * 4, "shard")
    shard_weights = (
        sharded.distinct()
        .groupBy("shard")
        .applyInArrow(lambda shard: _fit_shard(shard, ftrl), "slot int, weight double")
    )
    mean_weights = shard_weights.groupBy("slot").agg(
        (F.sum(F.col("weight").cast("decimal(28,12)")) / num_shards).alias("weight")
    )
    weights_table = mean_weights.select(
        "slot", F.col("weight").cast("double")
    ).toArrow()
    weights = np.zeros(1 << HASH_BITS, np.float32)
    weights[weights_table["slot"].to_numpy()] = weights_table["weight"].to_numpy()
    return weights


def score_quality(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Add ``score``, the probability of label 1 for each row's full ``text``, without a shuffle.

    Null text is scored as empty text, using only the bias and length features. Identical texts get identical scores.
    Other columns pass through, including nulls, but an existing ``score`` is replaced. Empty input gives empty output.
    """
    return with_batch_columns(
        docs, partial(_score, weights=weights), "score double", sanitize_text()
    )


def _score(batch: pa.RecordBatch, weights: np.ndarray) -> dict:
    margins = np.zeros(len(batch))
    for doc_indices, feature_indices, scale in _extract_features(batch["text"]):
        margins += (
            np.bincount(doc_indices, weights[feature_indices], len(batch)) * scale
        )
    return {"score": _sigmoid(margins)}


def _fit_shard(shard: pa.Table, ftrl: FtrlConfig) -> pa.Table:
    sorted_shard = shard.sort_by(
        [("doc_id", "ascending"), ("label", "ascending"), ("text", "ascending")]
    )
    examples = []
    for batch in slice_batches(sorted_shard.to_batches()):
        feature_groups = list(_extract_features(batch["text"]))
        keys = np.concatenate(
            [
                doc_indices << HASH_BITS | feature_indices
                for doc_indices, feature_indices, _ in feature_groups
            ]
        )
        keys, inverse = np.unique(keys, return_inverse=True)
        values = np.bincount(
            inverse,
            np.concatenate(
                [scale[doc_indices] for doc_indices, _, scale in feature_groups]
            ),
        )
        feature_indices = keys % (1 << HASH_BITS)
        spans = pairwise(np.searchsorted(keys >> HASH_BITS, np.arange(len(batch) + 1)))
        examples += [
            (feature_indices[start:end], values[start:end], label)
            for (start, end), label in zip(spans, batch["label"].to_pylist())
        ]
    weights = ftrl.fit(examples)
    nonzero_indices = np.flatnonzero(weights)
    return pa.table(
        {"slot": nonzero_indices.astype(np.int32), "weight": weights[nonzero_indices]}
    )


def _extract_features(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield, per feature group, each occurrence's document index and feature index, and each document's scale."""
    words = Words.of(texts)
    word_hashes = hash_strings(pc.utf8_lower(words.vocabulary))[words.ids]
    repetition_flags = np.zeros_like(word_hashes)
    for ngram_size in (1, 2):
        starts, hashes = words.windows(word_hashes, ngram_size)
        is_duplicate = pd.Index(
            chain_hashes(hashes, words.owners[starts].astype(np.uint64))
        ).duplicated()
        doc_indices = words.owners[starts[~is_duplicate]]
        yield doc_indices, _feature_indices(
            hashes[~is_duplicate], ngram_size
        ), np.bincount(doc_indices, minlength=len(texts)).clip(1) ** -0.5
        if ngram_size == 2:
            repetition_flags[starts + 1] = is_duplicate + 2 * (
                word_hashes[starts] == word_hashes[starts + 1]
            )
    for token_type, tokens in enumerate(
        [_word_shapes(words.vocabulary)[words.ids], repetition_flags], start=1
    ):
        for ngram_size in (1, 2):
            starts, hashes = words.windows(tokens, ngram_size)
            yield words.owners[starts], _feature_indices(
                hashes, 2 * token_type + ngram_size
            ), 1 / words.counts.clip(1)
    # Length buckets are cumulative, so the lowest bucket is always active and acts as the bias term.
    length_buckets = (2 * np.log2(words.counts + 1)).astype(np.int64) + 1
    tokens = concat_ranges(np.ones_like(length_buckets), length_buckets).astype(
        np.uint64
    )
    yield np.repeat(np.arange(len(texts)), length_buckets), _feature_indices(
        tokens, 0
    ), np.full(len(texts), 0.25)


def _feature_indices(hashes: np.ndarray, feature_group: int) -> np.ndarray:
    return (
        chain_hashes(hashes, np.uint64(feature_group)) >> np.uint64(64 - HASH_BITS)
    ).astype(np.int64)


def _word_shapes(vocabulary: pa.Array) -> np.ndarray:
    """Encode each word's first and last byte class (digit, upper, lower or literal symbol) and a short-word flag."""
    data, offsets = flatten_bytes(vocabulary)
    byte_classes = np.arange(256, dtype=np.uint64)
    for first, last in ("09", "AZ", "az"):
        byte_classes[ord(first) : ord(last) + 1] = ord(first)
    byte_classes[128:] = ord("a")
    padded = np.append(data, np.uint8(0))
    return (
        byte_classes[padded[offsets[:-1]]] << 9
        | byte_classes[padded[offsets[1:] - 1]] << 1
        | (np.diff(offsets) < 5)
    )


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)
