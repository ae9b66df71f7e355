"""Extract the main text of web pages using a minimum cut over each page's blocks.

A classifier assigns each block the log-odds of being content. This becomes the capacity of its edge from the source,
or to the sink if negative. Blocks that are adjacent or close in the DOM are connected by edges, so a block with weak
evidence takes the label of its neighbors. The cut is the labeling with the lowest total cost.

The classifier is a single linear model over text shape and markup features. Shape weights are learned from blocks
with unambiguous markup. Markup weights are fixed, because the markup supplies the training labels.
"""

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmill.llm.html_blocks import Block, Element
from trailmill.llm.html_layout import page_blocks
from trailmill.llm.min_cut import find_source_side
from trailmill.llm.sampling import bounded_sample
from trailmill.llm.texts import sanitize_text, with_batch_columns

# Prior weights for the shape features: intercept, log2 word count, link density score in quarters,
# sentence-ending punctuation, and heading flag.
PRIOR_WEIGHTS = (-1.5, 0.4, -1.0, 0.7, 1.0)
# Weights for the markup features: intercept, boilerplate score, isolated boilerplate flag, link density outside
# running text, and flags for being in the body text, in its article, or separate from it.
MARKUP_WEIGHTS = (-1.0, -12.0, -8.0, -4.0, 3.0, 2.0, -2.5)
# The cost of giving adjacent blocks different labels, and the extra cost if they are DOM siblings.
_ADJACENCY, _PROXIMITY = 0.25, 1.0
_CAPACITY_PER_NAT = 1_000


def train_block_classifier(
    pages: DataFrame, max_training_pages: int = 1_000, ridge: float = 0.05
) -> tuple[float, ...]:
    """Fit the shape feature weights on the ``html`` of at most ``max_training_pages`` distinct pages.

    Blocks in boilerplate elements are negative examples, and the remaining blocks in an article are positive examples.
    Only counts for the few hundred possible feature vectors are collected to the driver. ``ridge`` regularizes toward
    ``PRIOR_WEIGHTS``, which are returned if there are no training examples.
    """
    sample_df = bounded_sample(pages.select(sanitize_text("html")), max_training_pages)
    shapes_df = sample_df.mapInArrow(
        _count_shape_features, "shape array<bigint>, is_content boolean, blocks bigint"
    )
    shape_counts = sorted(
        shapes_df.groupBy("shape", "is_content").agg(F.sum("blocks")).collect()
    )
    if not shape_counts:
        return PRIOR_WEIGHTS
    features, labels, counts = (
        np.array(values, float) for values in zip(*shape_counts)
    )
    frequencies = counts / counts.sum()
    weights = np.array(PRIOR_WEIGHTS)
    # Using an upper bound on the Hessian of the logistic loss guarantees that every step lowers the loss.
    hessian = features.T * frequencies @ features / 4 + ridge * np.eye(len(weights))
    for _ in range(200):
        errors = 1 / (1 + np.exp(-features @ weights)) - labels
        weights -= np.linalg.solve(
            hessian,
            features.T @ (frequencies * errors) + ridge * (weights - PRIOR_WEIGHTS),
        )
    return tuple(weights.round(6).tolist())


def extract_main_text(
    pages: DataFrame, weights: Sequence[float] = PRIOR_WEIGHTS
) -> DataFrame:
    """Extract the main content of each ``html`` document into ``text``, and add ``n_blocks`` and ``n_content_blocks``.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts, styles, markup and user comments are removed.
    Character references are decoded, whitespace within a block is collapsed, and blocks are joined in document order
    with a blank line. A single ``<br>`` becomes a space and two in a row end a block. No shuffle is required.

    Null or empty HTML and pages without content produce an empty string. Long and malformed pages are parsed in full.
    A block is dropped if both labels have the same cost. Duplicate rows get identical results. Existing columns named
    like an output column are overwritten; all others pass through, including nulls. Empty input gives empty output.
    """
    schema = "text string, n_blocks bigint, n_content_blocks bigint"
    return with_batch_columns(
        pages, partial(_extract_batch, weights=weights), schema, sanitize_text("html")
    )


def _extract_batch(batch: pa.RecordBatch, weights: Sequence[float]) -> dict:
    result = {"text": [], "n_blocks": [], "n_content_blocks": []}
    for blocks in map(page_blocks, batch["text"].to_pylist()):
        capacities = [
            round(_CAPACITY_PER_NAT * _log_odds(block, weights)) for block in blocks
        ]
        edges = (
            (a, b, round(_CAPACITY_PER_NAT * cost))
            for a, b, cost in _iter_block_edges(blocks)
        )
        content = [
            block.text
            for block, is_content in zip(blocks, find_source_side(capacities, edges))
            if is_content
        ]
        result["text"].append("\n\n".join(content))
        result["n_blocks"].append(len(blocks))
        result["n_content_blocks"].append(len(content))
    return result


def _count_shape_features(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    blocks = (
        block
        for batch in batches
        for html in batch["text"].to_pylist()
        for block in page_blocks(html)
    )
    labeled_blocks = (
        block
        for block in blocks
        if block.element.furniture == 1 or block.element.in_article
    )
    counts = Counter(
        (_shape_features(block), block.element.furniture < 1)
        for block in labeled_blocks
    )
    rows = [
        {"shape": shape, "is_content": label, "blocks": count}
        for (shape, label), count in counts.items()
    ]
    if rows:
        yield pa.RecordBatch.from_pylist(rows)


def _shape_features(block: Block) -> tuple[int, ...]:
    log_word_count = min((block.text.count(" ") + 1).bit_length(), 8)
    return (
        1,
        log_word_count,
        round(4 * _link_density_score(block)),
        int(block.ends_sentence),
        int(block.is_heading),
    )


def _markup_features(block: Block) -> tuple[float, ...]:
    element = block.element
    location_flags = (
        element.in_body_text,
        element.in_body_text and element.in_article,
        element.is_apart,
    )
    return (
        1,
        element.furniture,
        block.is_stray,
        _link_density_score(block),
        *location_flags,
    )


def _link_density_score(block: Block) -> float:
    """Score link density from 0 (at most half link text) to 1 (all link text). Running text always scores 0."""
    return 0.0 if block.is_woven_in else max(2 * block.link_share - 1, 0.0)


def _log_odds(block: Block, weights: Sequence[float]) -> float:
    return math.sumprod(weights, _shape_features(block)) + math.sumprod(
        MARKUP_WEIGHTS, _markup_features(block)
    )


def _iter_block_edges(blocks: list[Block]) -> Iterator[tuple[int, int, float]]:
    """Yield edges linking each block to its predecessor, and to its previous matching sibling if not adjacent."""
    last_index_by_key = {}
    for index, block in enumerate(blocks):
        element = block.element
        if index:
            yield index - 1, index, _ADJACENCY + _PROXIMITY * _dom_proximity(
                blocks[index - 1].element, element
            )
        sibling_key = (
            element.parent,
            element.tag,
            element.furniture,
            element.in_body_text,
        )
        if last_index_by_key.get(sibling_key, index) < index - 1:
            yield last_index_by_key[sibling_key], index, _PROXIMITY
        last_index_by_key[sibling_key] = index


def _dom_proximity(a: Element, b: Element) -> float:
    """Return 1 for siblings, halved for each extra step in the DOM, and 0 across a boilerplate boundary."""
    if abs(a.furniture - b.furniture) > 0.5:
        return 0.0
    if a.parent is b.parent:
        return 1.0
    heights = {
        ancestor: height for height, ancestor in enumerate(islice(a.lineage(), 4))
    }
    for height, ancestor in enumerate(islice(b.lineage(), 4)):
        if ancestor in heights:
            return min(2.0 ** (2 - height - heights[ancestor]), 1.0)
    return 0.0
