"""An R-tree over the count vectors of sets, used for the Jaccard similarity join within one task.

Tokens are hashed into groups, and each set is represented by its token counts per group. The sum of the element-wise
minima of two vectors is an upper bound on the overlap of their sets. Using the upper corner of a bounding box gives
a bound for every set inside it.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

GROUPS = 128
FANOUT = 8
# Point layout: neighbourhood (a blocking key that candidate pairs must share), set size, then the counts.
_NEIGHBOURHOOD = 0
_SIZE = 1
_COUNTS = slice(2, None)
_PROBE_BATCH_SIZE = 16


def build_count_vectors(
    tokens: np.ndarray, sizes: np.ndarray, neighbourhoods: np.ndarray
) -> np.ndarray:
    """Build one point per set from the concatenated token hashes of all sets."""
    flat_idx = np.repeat(np.arange(len(sizes)), sizes) * GROUPS + tokens % GROUPS
    counts = np.bincount(flat_idx, minlength=len(sizes) * GROUPS).reshape(-1, GROUPS)
    return np.column_stack(
        [np.unique(neighbourhoods, return_inverse=True)[1], sizes, counts]
    ).astype(np.int32)


def meets_jaccard_threshold(
    overlap: np.ndarray, size_sum: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return whether two sets with this overlap and sum of sizes meet the Jaccard similarity threshold."""
    return overlap * threshold.denominator >= (size_sum - overlap) * threshold.numerator


@dataclass(frozen=True)
class CountTree:
    """A packed R-tree. The children of box ``k`` start at ``k * FANOUT`` in the next level; the leaves are points."""

    order: np.ndarray
    levels: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def load(cls, points: np.ndarray) -> "CountTree":
        """Bulk-load top-down, sorting each box by neighbourhood if it spans several, otherwise by its widest axis."""
        order, span = np.arange(len(points)), FANOUT
        while span < len(points):
            span *= FANOUT
        while span > FANOUT:
            starts = np.arange(0, len(points), span)
            boxes = np.arange(len(points)) // span
            widths = np.maximum.reduceat(points[order], starts) - np.minimum.reduceat(
                points[order], starts
            )
            axes = np.where(
                widths[:, _NEIGHBOURHOOD] > 0, _NEIGHBOURHOOD, widths.argmax(axis=1)
            )
            order = order[np.lexsort((points[order, axes[boxes]], boxes))]
            span //= FANOUT
        mins = maxs = points[order]
        levels = [(mins, maxs)]
        while len(mins) > FANOUT:
            starts = np.arange(0, len(mins), FANOUT)
            mins = np.minimum.reduceat(mins, starts)
            maxs = np.maximum.reduceat(maxs, starts)
            levels.insert(0, (mins, maxs))
        return cls(order, levels)

    def candidates(
        self, probes: np.ndarray, threshold: Fraction
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (probe, indexed point) pairs whose overlap bound meets the threshold, ordered by probe."""
        for start in range(0, len(probes), _PROBE_BATCH_SIZE):
            probe = np.arange(start, min(start + _PROBE_BATCH_SIZE, len(probes)))
            box = np.zeros_like(probe)
            for mins, maxs in self.levels:
                probe = np.repeat(probe, FANOUT)
                box = (box[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                probe = probe[box < len(mins)]
                box = box[box < len(mins)]
                neighbourhood = probes[probe, _NEIGHBOURHOOD]
                in_range = (mins[box, _NEIGHBOURHOOD] <= neighbourhood) & (
                    neighbourhood <= maxs[box, _NEIGHBOURHOOD]
                )
                probe, box = probe[in_range], box[in_range]
                max_overlap = np.minimum(
                    probes[probe, _COUNTS], maxs[box, _COUNTS]
                ).sum(axis=1, dtype=np.int64)
                best_size = np.clip(max_overlap, mins[box, _SIZE], maxs[box, _SIZE])
                is_candidate = meets_jaccard_threshold(
                    np.minimum(max_overlap, best_size),
                    probes[probe, _SIZE] + best_size,
                    threshold,
                )
                probe = probe[is_candidate]
                box = box[is_candidate]
            yield probe, self.order[box]
