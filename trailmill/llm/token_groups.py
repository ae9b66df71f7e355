"""Align two tokenizations of the same texts by byte offset."""

import os
import re
from collections.abc import Callable
from dataclasses import dataclass
from itertools import batched, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from trailmill.llm.texts import flatten_bytes

# Bits per token id when a pair of ids is packed into one integer.
ID_BITS = 20
_SPACE = ord(" ")
# Bytes that a byte-level vocabulary maps to themselves. All other bytes map to code points starting at 256.
_PRINTABLE_BYTES = frozenset(
    [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
)


@dataclass(frozen=True)
class Vocabulary:
    """An encoder for space-prefixed texts, together with the decoded bytes of each token id."""

    encode: Callable[[list[str]], list[list[int]]]
    spellings: list[bytes]

    @classmethod
    def load(cls, definition: bytes) -> "Vocabulary":
        """Load a byte-level JSON tokenizer, or a SentencePiece model that adds its own prefix space."""
        vocab = (
            cls._byte_level if definition.startswith(b"{") else cls._sentence_piece
        )(definition)
        if len(vocab.spellings) > 1 << ID_BITS:
            raise ValueError(
                f"A vocabulary may have {1 << ID_BITS} ids, not {len(vocab.spellings)}"
            )
        return vocab

    @classmethod
    def _byte_level(cls, definition: bytes) -> "Vocabulary":
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(definition)
        code_points = count(256)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        byte_decoder = {
            next(code_points): byte
            for byte in range(256)
            if byte not in _PRINTABLE_BYTES
        }
        tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
        return cls(
            lambda texts: [
                encoded.ids
                for encoded in tokenizer.encode_batch_fast(
                    texts, add_special_tokens=False
                )
            ],
            [
                (token or "").translate(byte_decoder).encode("latin-1", "replace")
                for token in tokens
            ],
        )

    @classmethod
    def _sentence_piece(cls, definition: bytes) -> "Vocabulary":
        model = SentencePieceProcessor(model_proto=definition)

        def decode_token(token_id: int) -> bytes:
            piece = model.id_to_piece(token_id)
            return (
                bytes.fromhex(piece[3:5])
                if model.is_byte(token_id)
                else piece.replace("▁", " ").encode()
            )

        return cls(
            lambda texts: model.encode([text[1:] for text in texts], num_threads=1),
            [decode_token(token_id) for token_id in range(model.vocab_size())],
        )

    @property
    def spans_words(self) -> bool:
        return any(re.search(rb"[!-~] ", token_bytes) for token_bytes in self.spellings)


@dataclass(frozen=True)
class AlignedTexts:
    """Texts stored as lists of word ids (``words``), with the groups and links of each distinct word.

    A group is ``(a_ids, b_ids)``, the tokens between consecutive boundaries shared by both tokenizers. A link is the
    id pair of two overlapping tokens. A text that does not round-trip exactly through both tokenizers has no words.
    """

    words: pa.ListArray
    groups: pa.ListArray
    links: pa.ListArray
    token_counts: tuple[np.ndarray, np.ndarray]

    def of_words(self, values: pa.Array) -> pa.ListArray:
        """Gather per-word values into one list per text."""
        return pa.ListArray.from_arrays(self._bounds, values.take(self.words.flatten()))

    def joined(self, lists: pa.ListArray) -> pa.ListArray:
        """Concatenate per-word lists into one list per text."""
        gathered = lists.take(self.words.flatten())
        return pa.ListArray.from_arrays(
            gathered.offsets.take(self._bounds), gathered.values
        )

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word values for each text."""
        return np.diff(
            _sizes_to_offsets(values[self.words.flatten().to_numpy()])[self._bounds]
        )

    @property
    def _bounds(self) -> np.ndarray:
        offsets = self.words.offsets.to_numpy()
        return offsets - offsets[0]


def align(texts: pa.Array, a_vocab: Vocabulary, b_vocab: Vocabulary) -> AlignedTexts:
    """Prefix each text with a space and align it, tokenizing each distinct word once. Empty texts have no words."""
    data, offsets = flatten_bytes(texts)
    is_nonempty = np.diff(offsets) > 0
    data = np.insert(data, offsets[:-1][is_nonempty], _SPACE)
    offsets = offsets + _sizes_to_offsets(is_nonempty)
    splits = (
        np.unique(offsets)
        if a_vocab.spans_words or b_vocab.spans_words
        else _word_boundaries(data, offsets)
    )
    words = pa.LargeStringArray.from_buffers(
        len(splits) - 1, pa.py_buffer(splits), pa.py_buffer(data)
    ).dictionary_encode()

    (a_ids, a_is_lossless), (b_ids, b_is_lossless) = (
        _encode_words(words.dictionary, vocab) for vocab in (a_vocab, b_vocab)
    )
    is_lossless = a_is_lossless & b_is_lossless
    a_ids, b_ids = _mask_lists(a_ids, is_lossless), _mask_lists(b_ids, is_lossless)
    a_ends, b_ends = (
        np.cumsum(
            np.fromiter(map(len, vocab.spellings), np.int64)[ids.values.to_numpy()]
        )
        for vocab, ids in ((a_vocab, a_ids), (b_vocab, b_ids))
    )
    link_ends, end_counts = np.unique(
        np.concatenate([a_ends, b_ends]), return_counts=True
    )
    group_ends = link_ends[end_counts == 2]
    word_offsets = np.append(0, a_ends)[a_ids.offsets.to_numpy()]

    def split_at(
        boundaries: np.ndarray, ends: np.ndarray, values: pa.Array
    ) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            np.searchsorted(ends, boundaries, "right").astype(np.int32), values
        )

    encodings = (a_ends, a_ids.values), (b_ends, b_ids.values)
    grouped_ids = [
        split_at(np.append(0, group_ends), *encoding) for encoding in encodings
    ]
    a_link_ids, b_link_ids = (
        ids.to_numpy()[np.searchsorted(ends, link_ends)].astype(np.int64)
        for ends, ids in encodings
    )

    word_ids = words.indices.to_numpy()
    text_offsets = np.searchsorted(splits, offsets).astype(np.int32)
    is_text_lossless = (
        np.diff(_sizes_to_offsets(~is_lossless[word_ids])[text_offsets]) == 0
    )
    return AlignedTexts(
        _mask_lists(pa.ListArray.from_arrays(text_offsets, word_ids), is_text_lossless),
        split_at(
            word_offsets,
            group_ends,
            pa.StructArray.from_arrays(grouped_ids, ["a_ids", "b_ids"]),
        ),
        split_at(word_offsets, link_ends, pa.array(a_link_ids << ID_BITS | b_link_ids)),
        (a_ids.value_lengths().to_numpy(), b_ids.value_lengths().to_numpy()),
    )


def _word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the offsets where every tokenizer splits: text boundaries and spaces not preceded by whitespace.

    Non-ASCII whitespace and the SentencePiece space marker fall within U+0080 to U+00BF and U+1000 to U+3FFF. A text's
    trailing space stays attached to its last word.
    """
    spaces = np.flatnonzero(data == _SPACE)
    prev1, prev2, prev3 = (data[(spaces - lag).clip(0)] for lag in (1, 2, 3))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[
        spaces[(prev1 > _SPACE) & (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))]
    ] = True
    is_boundary[offsets - 1] = False
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _encode_words(
    words: pa.Array, vocab: Vocabulary
) -> tuple[pa.ListArray, np.ndarray]:
    """Return each word's token ids and whether they decode back to the original word."""
    encoded_batches = (
        vocab.encode(list(batch)) for batch in batched(words.to_pylist(), 4_096)
    )
    ids = pa.array(
        (token_ids for batch in encoded_batches for token_ids in batch),
        pa.list_(pa.int32()),
    )
    decoded = pa.ListArray.from_arrays(
        ids.offsets, pa.array(vocab.spellings, pa.binary()).take(ids.values)
    )
    return ids, pc.equal(
        pc.binary_join(decoded, b""), words.cast(pa.binary())
    ).to_numpy(zero_copy_only=False)


def _mask_lists(lists: pa.ListArray, mask: np.ndarray) -> pa.ListArray:
    offsets = _sizes_to_offsets(lists.value_lengths().to_numpy() * mask).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(offsets, lists.filter(mask).flatten())


def _sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.append(0, np.cumsum(sizes, dtype=np.int64))
