"""Helpers for processing a DataFrame's text column with NumPy, in batches of a few megabytes."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trailmill.functions.columns import ColumnOrName, to_column

# Target bytes of text that a task processes at once. A longer text starts a new slice and is never split.
SLICE_BYTES = 2 << 20
# Fibonacci hashing constant: the odd integer nearest to 2^64 / golden ratio. It mixes low bits into high bits.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def sanitize_text(text: ColumnOrName = "text") -> Column:
    """Return a ``text`` column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(to_column(text), F.lit(""))).alias("text")


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with existing columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand a struct into columns, evaluating it once per row. Existing columns with the same names are replaced."""
    temp_col = temp_column_name()
    struct_df = df.withColumn(temp_col, F.explode(F.array(struct)))
    return struct_df.withColumns(
        {
            field: F.col(temp_col)[field]
            for field in struct_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def with_batch_columns(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], Mapping[str, Sequence]],
    schema: str,
    *inputs: Column,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``batch_fn`` to slices of the inputs, which must include ``text``."""
    return_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(return_type)

    @F.arrow_udf(return_type)
    def compute_columns(batch: pa.Array) -> pa.Array:
        chunks = slice_batches([pa.RecordBatch.from_struct_array(batch)])
        return pa.concat_arrays(
            [
                pa.record_batch(batch_fn(chunk), arrow_schema).to_struct_array()
                for chunk in chunks
            ]
        )

    return with_struct_fields(df, compute_columns(F.struct(*inputs)))


def slice_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with roughly ``target_bytes`` of ``text`` each."""
    for batch in filter(len, batches):
        end_offsets = np.cumsum(pc.binary_length(batch["text"]).to_numpy())
        split_points = np.flatnonzero(np.diff(end_offsets // target_bytes)) + 1
        for start, stop in pairwise([0, *split_points, len(batch)]):
            yield batch.slice(start, stop - start)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and their ``len(values) + 1`` offsets."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each (start, length) pair."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def hash_strings(values: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string that is stable across processes."""
    encoded = values.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(values))


def chain_hashes(prefix_hashes: np.ndarray, next_hashes: np.ndarray) -> np.ndarray:
    """Combine each sequence's hash with the hash of its next element. The result is order-sensitive."""
    return (
        (prefix_hashes ^ (prefix_hashes >> np.uint64(29))) * HASH_MULTIPLIER
        + next_hashes
    ) * HASH_MULTIPLIER


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, split on ASCII whitespace, flattened and dictionary-encoded."""

    vocabulary: pa.Array
    ids: np.ndarray
    owners: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        word_lists = pc.ascii_split_whitespace(texts)
        encoded = word_lists.flatten().dictionary_encode()
        ids = encoded.indices.to_numpy()
        is_word = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[ids]
        text_idx = pc.list_parent_indices(word_lists).to_numpy()[is_word]
        return cls(
            encoded.dictionary,
            ids[is_word],
            text_idx,
            np.bincount(text_idx, minlength=len(texts)),
        )

    @property
    def bounds(self) -> np.ndarray:
        """The offset of each text's first word, followed by the total word count."""
        return np.concatenate([[0], np.cumsum(self.counts)])

    def windows(self, tokens: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and hash of each ``width``-word n-gram within a text, given one 64-bit token per word."""
        n_windows = max(len(tokens) - width + 1, 0)
        hashes = tokens[:n_windows]
        for offset in range(1, width):
            hashes = chain_hashes(hashes, tokens[offset : offset + n_windows])
        starts = np.flatnonzero(
            self.owners[:n_windows] == self.owners[width - 1 : width - 1 + n_windows]
        )
        return starts, hashes[starts]

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word integer values for each text."""
        return np.diff(
            np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[self.bounds]
        )
