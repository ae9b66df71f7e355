"""Convert texts to sorted sets of hashed word shingles."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from trailmill.llm.texts import Words, chain_hashes, hash_strings, concat_ranges

_HASH_BITS = 57
_MAX_LENGTH = 63


def shingle_sets(texts: pa.Array, width: int) -> pa.ListArray:
    """Return each text's distinct ``width``-word shingles after ASCII lowercasing. Shorter texts form one shingle.

    Each shingle is an integer with a hash in the low bits and its inverted length in the high bits, so longer shingles
    sort first. These tend to be rarer, which makes a set's prefix selective without computing frequencies.
    """
    words = Words.of(pc.ascii_lower(texts))
    # Pad each text with empty tokens so that windows never cross into the next text and a short text fills one window.
    padding = width - 1
    positions = np.arange(len(words.ids)) + padding * words.owners
    tokens, token_lengths = np.zeros(
        (2, len(positions) + padding * (len(texts) + 1)), np.uint64
    )
    tokens[positions] = hash_strings(words.vocabulary)[words.ids]
    token_lengths[positions] = pc.binary_length(words.vocabulary).to_numpy()[words.ids]

    num_windows = len(tokens) - padding
    hashes, lengths = np.zeros((2, num_windows), np.uint64)
    for shift in range(width):
        hashes = chain_hashes(hashes, tokens[shift : shift + num_windows])
        lengths += token_lengths[shift : shift + num_windows]
    inverted_lengths = _MAX_LENGTH - np.minimum(lengths, _MAX_LENGTH)
    shingle_counts = np.maximum(words.counts - padding, words.counts.clip(max=1))
    starts = words.bounds[:-1] + padding * np.arange(len(texts))
    shingles = (inverted_lengths << _HASH_BITS | hashes >> (64 - _HASH_BITS)).view(
        np.int64
    )[concat_ranges(starts, shingle_counts)]

    offsets = np.concatenate([[0], np.cumsum(shingle_counts)])
    for doc_shingles in np.split(shingles, offsets[1:-1]):
        doc_shingles.sort()
    is_first_occurrence = np.diff(shingles, prepend=-1) != 0
    is_first_occurrence[offsets[:-1][shingle_counts > 0]] = True
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(is_first_occurrence)])[offsets],
        shingles[is_first_occurrence],
    )
