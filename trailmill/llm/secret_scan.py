"""Secret scanning: high-recall patterns find candidates, and a random forest filters out false positives.

The forest is trained with Spark ML and its nodes are exported to arrays, so that detection, classification and
redaction run in a single pass over each text, with no join back to the documents.
"""

from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmill.functions.columns import ColumnOrName, to_column
from trailmill.llm.sampling import bounded_sample
from trailmill.llm.secret_candidates import (
    CANDIDATE_PREFILTER,
    candidate_features,
    find_candidates,
)
from trailmill.llm.secret_examples import common_words
from trailmill.llm.texts import sanitize_text, with_batch_columns
from trailmill.scaling.scratch import materialize, passing_folder
from trailmill.sources.folders import join_path

_SCHEMA = """n_candidates bigint, secrets array<struct<start: bigint, end: bigint, kind: string, probability: double>>,
    redacted string"""


@dataclass(frozen=True)
class SecretForest:
    """A random forest stored as flat node arrays, with its training dictionary. Leaves have feature index -1."""

    dictionary: frozenset[str]
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    secret_share: np.ndarray

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return each row's probability of being a secret: the mean fraction of secrets in the leaves it reaches."""
        nodes = np.tile(self.roots, (len(features), 1))
        while (is_internal := self.feature[nodes] >= 0).any():
            goes_left = (
                np.take_along_axis(features, self.feature[nodes], 1)
                <= self.threshold[nodes]
            )
            nodes = np.where(
                is_internal,
                np.where(goes_left, self.left[nodes], self.right[nodes]),
                nodes,
            )
        return self.secret_share[nodes].mean(axis=1)


def train_secret_forest(
    findings: DataFrame,
    dictionary: frozenset[str] | None = None,
    max_training_rows: int = 100_000,
    trees: int = 40,
    max_depth: int = 12,
) -> SecretForest:
    """Train a random forest on at most ``max_training_rows`` reviewed findings ``(path, text, value, is_secret)``.

    ``text`` is the line or snippet containing ``value``. A finding is ignored if its text, value or label is null, or
    if no candidate overlaps its value. A null path is treated as empty, and rows are deduplicated. Raises ValueError
    unless the training data contains both a secret and a false positive. ``dictionary`` defaults to
    ``common_words()``.
    """
    dictionary = frozenset(common_words()) if dictionary is None else dictionary
    valid_findings = findings.select("path", "text", "value", "is_secret").dropna(
        subset=["text", "value", "is_secret"]
    )
    featurize = partial(_featurize_findings, dictionary=dictionary)
    examples = bounded_sample(valid_findings, max_training_rows).mapInArrow(
        featurize, "features array<double>, label double"
    )
    examples = materialize(examples.withColumn("features", array_to_vector("features")))
    if examples.agg(F.min("label"), F.max("label")).first() != (0, 1):
        raise ValueError(
            "Training needs findings of both kinds, secrets and false positives"
        )
    classifier = RandomForestClassifier(
        numTrees=trees, maxDepth=max_depth, featureSubsetStrategy="onethird", seed=0
    )
    return extract_forest(findings.sparkSession, classifier.fit(examples), dictionary)


def extract_forest(
    spark: SparkSession,
    model: RandomForestClassificationModel,
    dictionary: frozenset[str],
) -> SecretForest:
    """Convert a model to a ``SecretForest`` by saving and reading it, as Spark ML exposes nodes only in saved form."""
    class_counts = [F.get("impurityStats", label) for label in (0, 1)]
    split_cols = "split.featureIndex", F.get("split.leftCategoriesOrThreshold", 0)
    with passing_folder(spark, "secret-forest") as temp_dir:
        model.save(temp_dir)
        saved_nodes = spark.read.parquet(join_path(temp_dir, "data")).select(
            "treeID", "nodeData.*"
        )
        nodes = saved_nodes.select(
            "treeID",
            "id",
            "leftChild",
            "rightChild",
            *split_cols,
            class_counts[1] / sum(class_counts),
        ).toArrow()
    nodes = nodes.sort_by([("treeID", "ascending"), ("id", "ascending")])
    _, node_ids, left, right, feature, threshold, secret_share = (
        column.to_numpy() for column in nodes.columns
    )
    root_offsets = np.arange(len(node_ids)) - node_ids
    return SecretForest(
        dictionary,
        np.unique(root_offsets),
        feature,
        threshold,
        root_offsets + left,
        root_offsets + right,
        secret_share,
    )


def scan_secrets(
    docs: DataFrame,
    forest: SecretForest,
    path: ColumnOrName,
    threshold: float = 0.5,
    mask: str = "[SECRET]",
) -> DataFrame:
    """Add ``n_candidates``, ``secrets`` and ``redacted`` for each row's full ``text``, without a shuffle.

    ``secrets`` lists the candidates whose probability is at least ``threshold``, as ``(start, end, kind, probability)``
    with zero-based code point offsets and an exclusive end. ``redacted`` is the text with each secret replaced by
    ``mask``. ``path`` is the column holding each text's source path.

    Null text has no candidates and stays null, and text without secrets is unchanged. A null path is treated as empty.
    Long texts are not truncated, and duplicate rows get identical results. Existing columns with any of the three
    output names are replaced; all others pass through, including nulls. Empty input gives empty output.
    """
    scan = partial(_scan_batch, forest=forest, threshold=threshold, mask=mask)
    path_col = F.coalesce(to_column(path).cast("string"), F.lit("")).alias("path")
    scanned = with_batch_columns(docs, scan, _SCHEMA, sanitize_text(), path_col)
    return scanned.withColumn("redacted", F.coalesce("redacted", "text"))


def _scan_batch(
    batch: pa.RecordBatch, forest: SecretForest, threshold: float, mask: str
) -> dict:
    """Scan a batch for secrets. ``redacted`` is null for unchanged texts, so only modified texts are sent back."""
    row_indices = np.flatnonzero(
        pc.match_substring_regex(batch["text"], CANDIDATE_PREFILTER).to_numpy(
            zero_copy_only=False
        )
    )
    candidates, features = [], []
    for row_index, doc in zip(row_indices, batch.take(row_indices).to_pylist()):
        for candidate in find_candidates(doc["text"]):
            candidates.append((row_index, candidate))
            features.append(
                candidate_features(
                    doc["text"], candidate, doc["path"], forest.dictionary
                )
            )
    counts = np.zeros(len(batch), np.int64)
    secrets = [[] for _ in range(len(batch))]
    for (row_index, candidate), probability in zip(
        candidates, forest.probabilities(np.array(features))
    ):
        counts[row_index] += 1
        if probability >= threshold:
            secrets[row_index].append({**asdict(candidate), "probability": probability})
    redacted = [
        _redact(text.as_py(), spans, mask) if spans else None
        for text, spans in zip(batch["text"], secrets)
    ]
    return {"n_candidates": counts, "secrets": secrets, "redacted": redacted}


def _redact(text: str, spans: list[dict], mask: str) -> str:
    starts = [0, *(span["end"] for span in spans)]
    ends = [*(span["start"] for span in spans), len(text)]
    return mask.join(text[start:end] for start, end in zip(starts, ends))


def _featurize_findings(
    batches: Iterator[pa.RecordBatch], dictionary: frozenset[str]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for path, text, value, is_secret in zip(*batch.to_pydict().values()):
            rows += [
                {
                    "features": candidate_features(
                        text, candidate, path or "", dictionary
                    ),
                    "label": float(is_secret),
                }
                for candidate in find_candidates(text)
                if value
                and value
                in text[
                    max(candidate.start + 1 - len(value), 0) : candidate.end
                    - 1
                    + len(value)
                ]
            ]
        if rows:
            yield pa.RecordBatch.from_pylist(rows)
