"""Language identification using prediction by partial matching (PPM, escape method C, with exclusion).

Each language has a tree of byte contexts with next-byte counts. A byte is encoded in the longest context in which it
was observed, incurring an escape cost in every longer one. Counts are fixed after training, and a text is assigned
the language that encodes it in the fewest bits.

A context and its next byte are packed into one integer n-gram (``gram``), with the last byte least significant.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmill.llm.sampling import sample_per_label
from trailmill.llm.texts import (
    SLICE_BYTES,
    flatten_bytes,
    slice_batches,
    sanitize_text,
    with_batch_columns,
)

UNDETERMINED = "und"
MAX_ORDER = 6
# Fixed-point unit for summing code lengths, so a text's total does not depend on the other texts in its batch.
_BIT_FRACTION = 2.0**-28


@dataclass(frozen=True)
class ContextLevel:
    """Lookup tables for one context length: sorted n-grams with code lengths, and sorted contexts with escape costs.

    Escape costs include the exclusion adjustment, since bytes observed in a context cannot follow an escape from it.
    """

    grams: np.ndarray
    bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray


@dataclass(frozen=True)
class ContextTree:
    """A static PPM model for one language, with levels ordered from the empty context to the longest."""

    levels: tuple[ContextLevel, ...]

    @classmethod
    def from_counts(cls, counts: pd.DataFrame, order: int) -> "ContextTree":
        """Build a tree from ``(depth, gram, count)`` rows, which must include every suffix of each n-gram."""
        levels = []
        # The fallback below the empty context (order -1) is a uniform distribution over bytes.
        prev_grams = np.arange(256)
        prev_probs = np.full(256, 1 / 256)
        for depth in range(order + 1):
            grams, freqs = (
                counts.loc[counts["depth"] == depth, ["gram", "count"]]
                .sort_values("gram")
                .to_numpy()
                .T
            )
            contexts, context_ids, n_symbols = np.unique(
                grams >> 8, return_inverse=True, return_counts=True
            )
            totals = np.bincount(context_ids, freqs) + n_symbols
            escape_probs = n_symbols / totals
            suffix_indices = np.searchsorted(
                prev_grams, _last_bytes(grams, max(depth, 1))
            )
            excluded_mass = np.bincount(context_ids, prev_probs[suffix_indices])
            prev_grams = grams
            prev_probs = freqs / totals[context_ids]
            levels.append(
                ContextLevel(
                    grams,
                    -np.log2(prev_probs),
                    contexts,
                    -np.log2(escape_probs / (1 - excluded_mass)),
                )
            )
        return cls(tuple(levels))

    def code_lengths(self, grams: np.ndarray) -> np.ndarray:
        """Return the code length, in bits, of the last byte of each full-length n-gram."""
        bits = np.zeros(len(grams))
        pending = np.arange(len(grams))
        for depth, level in reversed(list(enumerate(self.levels))):
            suffixes = _last_bytes(grams[pending], depth + 1)
            is_coded, symbol_bits = _lookup_sorted(level.grams, level.bits, suffixes)
            bits[pending[is_coded]] += symbol_bits
            pending = pending[~is_coded]
            is_escaped, escape_bits = _lookup_sorted(
                level.contexts, level.escape_bits, suffixes[~is_coded] >> 8
            )
            bits[pending[is_escaped]] += escape_bits
        bits[pending] += 8
        return bits


def train_language_trees(
    docs: DataFrame, order: int = 3, max_training_texts: int = 5_000
) -> dict[str, ContextTree]:
    """Train one tree per ``lang``, counting contexts of up to ``order`` bytes at every byte of its training texts.

    Up to ``max_training_texts`` distinct texts per language are sampled by hash. No n-grams are pruned, so code lengths
    are exact. Counts are pre-aggregated within each task, and only those counts are shuffled.

    Rows with a null lang, or a null or empty text, are ignored. Long texts are not truncated, and duplicate rows are
    counted each time. Empty input returns no trees.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must be between 0 and {MAX_ORDER}, not {order}")
    labelled = docs.filter(F.col("lang").isNotNull() & (F.col("text") != "")).select(
        "lang", "text"
    )
    training = sample_per_label(labelled, "lang", max_training_texts).select(
        "lang", sanitize_text()
    )
    partial_counts = training.mapInArrow(
        partial(_count_grams, order=order), "lang string, gram bigint, count bigint"
    )
    max_order_counts = partial_counts.groupBy("lang", "gram").agg(
        F.sum("count").alias("count")
    )

    suffixes = F.array(
        *(F.col("gram") % (1 << 8 * (depth + 1)) for depth in range(order + 1))
    )
    counts = max_order_counts.select(
        "lang", "count", F.posexplode(suffixes).alias("depth", "gram")
    )
    counts = counts.groupBy("lang", "depth", "gram").agg(F.sum("count").alias("count"))
    return {
        lang: ContextTree.from_counts(group, order)
        for lang, group in counts.toArrow().to_pandas().groupby("lang")
    }


def identify_language(docs: DataFrame, trees: Mapping[str, ContextTree]) -> DataFrame:
    """Add ``lang_pred``, its code length ``bits`` for the whole ``text``, and ``score``, without a shuffle.

    The score is the language's posterior probability under a uniform prior; ties are broken alphabetically. A text
    that is null or has no letters gets ``und``, null bits and score 0, as does every text if ``trees`` is empty.
    Identical texts get identical results. Existing columns with one of the three output names are replaced; all others
    pass through unchanged, including nulls. Empty input returns an empty result.
    """
    identify = partial(_identify_batch, trees=dict(sorted(trees.items())))
    return with_batch_columns(
        docs, identify, "lang_pred string, score double, bits double", sanitize_text()
    )


def _identify_batch(batch: pa.RecordBatch, trees: dict[str, ContextTree]) -> dict:
    if not trees:
        return {
            "lang_pred": [UNDETERMINED] * len(batch),
            "score": np.zeros(len(batch)),
            "bits": [None] * len(batch),
        }
    order = len(next(iter(trees.values())).levels) - 1
    fixed_point_bits = np.zeros((len(trees), len(batch)), np.int64)
    for grams, offsets in _iter_ngram_blocks(batch["text"], order):
        encoded = pa.array(grams).dictionary_encode()
        distinct_grams = encoded.dictionary.to_numpy()
        gram_indices = encoded.indices.to_numpy().astype(np.intp)
        nonempty_rows = np.flatnonzero(np.diff(offsets))
        for totals, tree in zip(fixed_point_bits, trees.values()):
            costs = np.rint(tree.code_lengths(distinct_grams) / _BIT_FRACTION).astype(
                np.int64
            )
            totals[nonempty_rows] += np.add.reduceat(
                costs[gram_indices], offsets[nonempty_rows]
            )
    bits = fixed_point_bits * _BIT_FRACTION
    min_bits = bits.min(axis=0)
    has_letter = pc.match_substring_regex(batch["text"], r"\p{L}").to_numpy(
        zero_copy_only=False
    )
    return {
        "lang_pred": np.where(
            has_letter, np.array(list(trees), object)[bits.argmin(axis=0)], UNDETERMINED
        ),
        "score": has_letter / np.exp2(min_bits - bits).sum(axis=0),
        "bits": pa.array(min_bits, mask=~has_letter),
    }


def _count_grams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            chunks = slice_batches([batch.filter(pc.equal(batch["lang"], lang))])
            counts = [
                pc.value_counts(grams)
                for chunk in chunks
                for grams, _ in _iter_ngram_blocks(chunk["text"], order)
            ]
            if counts:
                table = pa.Table.from_struct_array(pa.concat_arrays(counts))
                for sums in (
                    table.group_by("values", use_threads=False)
                    .aggregate([("counts", "sum")])
                    .to_batches()
                ):
                    columns = {
                        "lang": pa.repeat(lang, len(sums)),
                        "gram": sums["values"],
                        "count": sums["counts_sum"],
                    }
                    yield pa.record_batch(columns)


def _iter_ngram_blocks(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield blocks of the n-grams ending at each byte, with per-block text offsets. Texts are left-padded with zeros."""
    data, offsets = flatten_bytes(texts)
    padded = np.concatenate([np.zeros(order, np.uint8), data])
    for start in range(0, len(data), 2 * SLICE_BYTES):
        size = min(2 * SLICE_BYTES, len(data) - start)
        grams = np.zeros(size, np.int64)
        for step in range(order + 1):
            grams <<= 8
            grams |= padded[start + step : start + step + size]
        for step in range(order):
            prefix_indices = offsets - start + step
            prefix_indices = prefix_indices[
                (prefix_indices >= 0) & (prefix_indices < size)
            ]
            grams[prefix_indices] = _last_bytes(grams[prefix_indices], step + 1)
        yield grams, np.clip(offsets - start, 0, size)


def _last_bytes(grams: np.ndarray, n_bytes: int) -> np.ndarray:
    return grams & ((1 << 8 * n_bytes) - 1)


def _lookup_sorted(
    keys: np.ndarray, values: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the ``queries`` found in the sorted ``keys``, and their corresponding values."""
    indices = np.searchsorted(keys, queries)
    found = indices < len(keys)
    found[found] = keys[indices[found]] == queries[found]
    return found, values[indices[found]]
