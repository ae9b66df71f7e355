"""Tokenize documents and split the token ids into pieces that fit a context window."""

import string
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from trailmill.llm.texts import Words, concat_ranges, slice_batches, sanitize_text

PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, token_ids binary"
)
ID_BYTES = 4
# Each distinct word is encoded once per slice, so use larger slices than the default.
_SLICE_BYTES = 16 << 20
_ID_LIST_TYPE = pa.list_(pa.uint32())
# A plain word consists of Latin letters followed by optional trailing punctuation.
_LETTERS = string.ascii_lowercase + "ßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
_PUNCTUATION = ".,;:!?#$%&*"
_PLAIN_WORD = f"^[{_LETTERS}A-ZÀ-ÖØ-Þ]+[{_PUNCTUATION}]*$"
# If per-word and full-text encoding agree on this text, the tokenizer ignores case and whitespace and splits on
# punctuation.
_PROBE_TEXT = f" The THE the\tcat's,  Éclair.\n\nend!! x1 (a) {_LETTERS}{_PUNCTUATION}"


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, window: int = 2_048, end_id: int = 1
) -> DataFrame:
    """Tokenize each row's full ``text``, append ``end_id``, and split the ids into full windows and a remainder.

    The result follows ``PIECES_SCHEMA``: ``start`` is the piece's token offset in the document, ``doc_tokens`` is the
    document's token count, and ``token_ids`` holds little-endian unsigned 32-bit ids. The tokenizer's JSON file is read
    on the driver and serialized with the tasks. No shuffle is required.

    A null or empty text produces only ``end_id``. Every row counts as a document, including duplicates and rows with a
    null id. Other columns are ignored. Empty input produces no pieces.
    """
    tokenize_partition = partial(
        _tokenize_and_split_batches,
        definition=Path(tokenizer_path).read_text("utf-8"),
        window=window,
        end_id=end_id,
    )
    return docs.select(F.col("doc_id").cast("bigint"), sanitize_text()).mapInArrow(
        tokenize_partition, PIECES_SCHEMA
    )


def _tokenize_and_split_batches(
    batches: Iterator[pa.RecordBatch], definition: str, window: int, end_id: int
) -> Iterator[pa.RecordBatch]:
    tokenizer = Tokenizer.from_str(definition)
    probe = pa.array([_PROBE_TEXT])
    tokenizer.no_truncation()
    tokenizer.no_padding()
    encode = (
        _encode_by_word
        if np.array_equal(
            _encode_by_word(tokenizer, probe)[0], _encode_by_text(tokenizer, probe)[0]
        )
        else _encode_by_text
    )
    for batch in slice_batches(batches, _SLICE_BYTES):
        ids, doc_offsets = encode(tokenizer, batch["text"])
        ids = np.insert(ids, doc_offsets[1:], end_id).astype("<u4", copy=False)
        doc_lengths = np.diff(doc_offsets) + 1
        n_pieces = -(-doc_lengths // window)
        doc_idx = np.repeat(np.arange(len(batch)), n_pieces)
        starts = window * concat_ranges(np.zeros_like(n_pieces), n_pieces)
        lengths = np.minimum(doc_lengths[doc_idx] - starts, window)
        offsets = (ID_BYTES * np.concatenate([[0], np.cumsum(lengths)])).astype(
            np.int32
        )
        token_ids = pa.Array.from_buffers(
            pa.binary(), len(doc_idx), [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
        )
        columns = [
            batch["doc_id"].take(doc_idx),
            starts,
            lengths,
            doc_lengths[doc_idx],
            token_ids,
        ]
        yield pa.record_batch(
            columns, names=["doc_id", "start", "length", "doc_tokens", "token_ids"]
        )


def _encode_by_text(
    tokenizer: Tokenizer, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of all texts and the offsets that delimit each text."""
    ids = _encode_to_lists(tokenizer, texts)
    return ids.values.to_numpy(), ids.offsets.to_numpy().astype(np.int64)


def _encode_by_word(
    tokenizer: Tokenizer, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Like ``_encode_by_text``, but encode each distinct word once. Plain word stems skip the expensive normalizer."""
    words = Words.of(texts)
    is_plain = pc.match_substring_regex(words.vocabulary, _PLAIN_WORD)
    stems = pc.if_else(
        is_plain, pc.utf8_lower(pc.ascii_rtrim(words.vocabulary, _PUNCTUATION)), ""
    ).dictionary_encode()
    suffixes = pc.utf8_ltrim(words.vocabulary, _LETTERS + _LETTERS.upper())
    remainders = pc.if_else(is_plain, suffixes, words.vocabulary).dictionary_encode()

    pre_tokenizer = tokenizer.pre_tokenizer
    tokenize = tokenizer.model.tokenize
    char_map = (
        {
            ord(letter): pre_tokenizer.pre_tokenize_str(letter)[0][0]
            for letter in _LETTERS
        }
        if pre_tokenizer
        else {}
    )
    stem_ids = (
        [token.id for token in tokenize(stem.translate(char_map))]
        for stem in stems.dictionary.to_pylist()
    )
    lookup = pa.concat_arrays(
        [
            pa.array(stem_ids, _ID_LIST_TYPE),
            _encode_to_lists(tokenizer, remainders.dictionary),
        ]
    )
    word_parts = np.column_stack(
        [stems.indices, remainders.indices.to_numpy() + len(stems.dictionary)]
    )
    word_parts = lookup.take(word_parts.ravel())
    ids = pa.ListArray.from_arrays(word_parts.offsets[::2], word_parts.values).take(
        words.ids
    )
    return ids.values.to_numpy(), ids.offsets.to_numpy()[words.bounds].astype(np.int64)


def _encode_to_lists(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    return pa.array(
        (
            tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        ),
        _ID_LIST_TYPE,
    )
