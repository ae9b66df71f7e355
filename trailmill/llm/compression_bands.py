"""Text quality filters based on word counts and Zstandard compression ratios, per document and per chunk.

The ratio is compressed bytes divided by UTF-8 bytes. Repetitive text falls below the band expected for prose,
and encoded or random text lies above it. Longer texts compress better, so the band depends on length.
Thresholds are fixed, so each result depends only on its own text. The defaults are wide enough for any
prose; ``fit_lower_bounds`` derives tighter bounds from a reference corpus of acceptable texts.
"""

from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmill.llm.texts import (
    Words,
    chain_hashes,
    hash_strings,
    sanitize_text,
    with_batch_columns,
)

SYMBOLS = b"#*$%&|<>"
# (length in bytes, minimum ratio, maximum ratio) for prose at compression level 3.
PROSE_BANDS = (
    (64, 0.60, 1.30),
    (256, 0.48, 0.92),
    (1_024, 0.40, 0.70),
    (4_096, 0.30, 0.59),
    (16_384, 0.27, 0.54),
    (65_536, 0.24, 0.52),
    (1_048_576, 0.20, 0.50),
)
# Latin scripts take up to this many bytes per character. The band widens in proportion for other scripts.
_LATIN_WIDTH = 1.25
# Lower bounds are fitted on two length bins per doubling. The existing bound is a prior worth this many documents.
_CLASSES_PER_DOUBLING, _PRIOR_DOCUMENTS = 2, 20
# The interquartile range of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349

_SCHEMA = """n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
    base_failed boolean, ratio double, n_chunks bigint, n_odd_chunks bigint, reason string, kept boolean"""


@dataclass(frozen=True)
class QualityRules:
    """Quality filter thresholds. Ratio bounds are interpolated between the lengths in ``bands`` on a log scale.

    Random letters compress about as well as dense prose, but no better than when they are shuffled. Texts of at least
    one chunk must therefore also compress to at most ``max_share_of_shuffled`` of their compressed size when shuffled.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    level: int = 3
    bands: tuple[tuple[int, float, float], ...] = PROSE_BANDS
    chunk_bytes: int = 1_024
    chunk_band: tuple[float, float] = (0.30, 0.74)
    max_odd_chunk_share: float = 0.25
    max_share_of_shuffled: float = 0.98

    def band_at(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the lower and upper ratio bounds for the given text sizes in bytes."""
        lengths, lower_bounds, upper_bounds = np.transpose(self.bands)
        interpolate = partial(np.interp, np.log(sizes.clip(1)), np.log(lengths))
        return interpolate(lower_bounds), interpolate(upper_bounds)


def fit_lower_bounds(
    docs: DataFrame, rules: QualityRules = QualityRules(), n_stddevs: float = 3.5
) -> QualityRules:
    """Return rules with lower bounds raised to ``n_stddevs`` below the median log ratio per length in a reference set.

    Medians and quartiles are exact, computed over every ``text`` that passes the given rules, and one row per length
    bin is collected to the driver. Bins with fewer documents get smaller adjustments. Adjustments are then smoothed
    with a five-bin rolling median, so that one bin dominated by duplicates cannot set a bound. Bounds never decrease,
    and empty input returns the rules unchanged.
    """
    length_bin = F.round(_CLASSES_PER_DOUBLING * F.log2(F.octet_length("text")))
    valid_docs = apply_quality_rules(docs.select("text"), rules).filter(
        "kept AND ratio IS NOT NULL"
    )
    quartiles = F.percentile(F.round(F.log("ratio"), 3), [0.25, 0.5, 0.75])
    bin_stats = sorted(
        valid_docs.groupBy(length_bin).agg(F.count("*"), quartiles).collect()
    )
    if not bin_stats:
        return rules
    bin_ids, counts, quartiles = (np.array(values) for values in zip(*bin_stats))
    sizes, (q1, median, q3) = 2 ** (bin_ids / _CLASSES_PER_DOUBLING), quartiles.T
    target_log_ratios = median - n_stddevs * (q3 - q1) / _IQR_PER_STDDEV
    adjustments = (
        (np.exp(target_log_ratios) - rules.band_at(sizes)[0]).clip(0)
        * counts
        / (counts + _PRIOR_DOCUMENTS)
    )
    adjustments = np.median(
        np.lib.stride_tricks.sliding_window_view(np.pad(adjustments, 2), 5), axis=1
    )

    lengths = np.union1d(sizes.round(), [length for length, _, _ in rules.bands])
    lower_bounds, upper_bounds = rules.band_at(lengths)
    lower_bounds += np.interp(
        np.log(lengths), np.log(sizes), adjustments, left=0, right=0
    )
    return replace(
        rules,
        bands=tuple(
            zip(
                lengths.astype(int).tolist(),
                lower_bounds.tolist(),
                upper_bounds.tolist(),
            )
        ),
    )


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics and the filter result for each row's ``text``, without a shuffle.

    * ``n_words`` and ``word_chars``: words delimited by ASCII whitespace, and their total code points.
    * ``n_symbols``: characters in ``SYMBOLS``.
    * ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    * ``n_repeat_words``: words in a trigram that occurs more than once in the text.
    * ``base_failed``: the text has too few words, or too many repeated words.
    * ``ratio``, ``n_chunks`` and ``n_odd_chunks`` (chunks outside their band). The last chunk is aligned to the end
      of the text and may overlap the previous one; a text shorter than one chunk has no chunks.
    * ``reason``: the first of ``too_short``, ``repeated_words``, ``repetitive``, ``incompressible`` and
      ``odd_chunks`` that applies. It is null if and only if ``kept`` is true.

    Null or empty texts have zero counts and a null ratio, and fail as too short. Long texts are not truncated. A value
    equal to a threshold passes. Duplicate rows get identical results. Other columns pass through, including nulls,
    unless their names match an output column, in which case they are overwritten. Empty input gives an empty result.
    """
    return with_batch_columns(
        docs, partial(_evaluate_quality, rules=rules), _SCHEMA, sanitize_text()
    )


def _evaluate_quality(batch: pa.RecordBatch, rules: QualityRules) -> dict:
    texts = batch["text"]
    raw = texts.cast(pa.large_binary()).to_pylist()
    words = Words.of(texts)
    n_repeat_words = _count_repeated_words(words)
    too_short = words.counts < rules.min_words
    too_many_repeats = 100 * n_repeat_words > rules.max_repeat_percent * words.counts

    compress = zstandard.ZstdCompressor(level=rules.level).compress
    sizes = pc.binary_length(texts).to_numpy()
    band_scale = np.maximum(
        sizes / pc.utf8_length(texts).to_numpy().clip(1) / _LATIN_WIDTH, 1
    )
    ratios = np.array([len(compress(text)) for text in raw]) / sizes.clip(1)
    lower_bounds, upper_bounds = rules.band_at(sizes)
    shuffled_sizes = np.array(
        [
            (
                len(compress(_shuffle_bytes(text)))
                if len(text) >= rules.chunk_bytes
                else np.inf
            )
            for text in raw
        ]
    )
    upper_bounds = np.minimum(
        upper_bounds * band_scale,
        rules.max_share_of_shuffled * shuffled_sizes / sizes.clip(1),
    )

    chunk_sizes = [
        [len(compress(chunk)) for chunk in _chunks(text, rules.chunk_bytes)]
        for text in raw
    ]
    n_chunks = np.array([len(doc_chunk_sizes) for doc_chunk_sizes in chunk_sizes])
    doc_idx = np.repeat(np.arange(len(raw)), n_chunks)
    chunk_ratios = np.concatenate(chunk_sizes) / rules.chunk_bytes
    is_outlier = (chunk_ratios < rules.chunk_band[0] / band_scale[doc_idx]) | (
        chunk_ratios > rules.chunk_band[1] * band_scale[doc_idx]
    )
    n_outlier_chunks = np.bincount(doc_idx[is_outlier], minlength=len(raw))

    failures = {
        "too_short": too_short,
        "repeated_words": too_many_repeats,
        "repetitive": ratios < lower_bounds / band_scale,
        "incompressible": ratios > upper_bounds,
        "odd_chunks": n_outlier_chunks > rules.max_odd_chunk_share * n_chunks,
    }
    return {
        "n_words": words.counts,
        "word_chars": words.total(
            pc.utf8_length(words.vocabulary).to_numpy()[words.ids]
        ),
        "n_symbols": [len(text) - len(text.translate(None, SYMBOLS)) for text in raw],
        "n_dup_lines": [_count_duplicate_lines(text) for text in raw],
        "n_repeat_words": n_repeat_words,
        "base_failed": too_short | too_many_repeats,
        "ratio": pa.array(ratios, mask=sizes == 0),
        "n_chunks": n_chunks,
        "n_odd_chunks": n_outlier_chunks,
        "reason": np.select(list(failures.values()), list(failures), None),
        "kept": ~np.any(list(failures.values()), axis=0),
    }


def _chunks(text: bytes, size: int) -> list[memoryview]:
    last_start = len(text) - size
    starts = [*range(0, last_start, size), last_start] if last_start >= 0 else []
    return [memoryview(text)[start : start + size] for start in starts]


def _shuffle_bytes(text: bytes) -> np.ndarray:
    return np.random.default_rng(0).permutation(np.frombuffer(text, np.uint8))


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: Words) -> np.ndarray:
    starts, hashes = words.windows(hash_strings(words.vocabulary)[words.ids], 3)
    doc_trigram_keys = chain_hashes(hashes, words.owners[starts].astype(np.uint64))
    repeated_starts = starts[pd.Index(doc_trigram_keys).duplicated(keep=False)]
    is_repeated = np.zeros(len(words.ids), bool)
    is_repeated[repeated_starts[:, None] + np.arange(3)] = True
    return words.total(is_repeated)
