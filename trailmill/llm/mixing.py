"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

If a source's target is 2.4 times its size, every document gets two guaranteed copies and the remaining 0.4 is sampled.
Each document has an inclusion probability proportional to its priority, and a rank: the odds of a uniform random number
divided by the odds of that probability. The lowest-ranked documents form the sample. Fixing the sample size in words up
front keeps each source close to its target and avoids the size variance of independent draws.

The fitted mixture has one row per source and is applied to each document independently, so text is never shuffled.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmill.llm.texts import temp_column_name, sanitize_text, with_struct_fields
from trailmill.scaling.joins import broadcast_if_small
from trailmill.scaling.numbering import with_offset
from trailmill.scaling.scratch import materialize

_WORD = r"[^\x20\x09-\x0D]+"
# The gap between a sample and its target is less than one document. Limit the candidates for filling it to a total word
# count of about this multiple of the gap.
_MAX_GAP_CANDIDATES = 16


def favour_longer(size: Column) -> Column:
    """Return a sampling priority that slightly favours full documents over fragments."""
    return F.log1p(size)


@dataclass(frozen=True)
class MixConfig:
    """Configuration for source mixing.

    ``weights`` is either a mapping by source (missing sources get 0) or a sequence cycled over the sources in code
    point order, nulls last. Targets sum to ``budget`` times the total word count. Each target is capped at
    ``max_copies`` times the source size, and the excess is redistributed to the other sources by weight. ``priority``
    maps a document's size to a positive number.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_copies: int = 3
    priority: Callable[[Column], Column] = favour_longer
    seed: int = 0


def with_size(docs: DataFrame) -> DataFrame:
    """Add or replace ``size``: the word count of the full ``text``, split on ASCII whitespace, or 0 for null."""
    return docs.withColumn(
        "size", F.regexp_count(sanitize_text(), F.lit(_WORD)).cast("bigint")
    )


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Add ``source_size``, ``target``, ``copies`` and ``taken`` (copies times size) to ``(doc_id, source, size)``.

    Each source's sample is cut off before the first document that would exceed its target. The remaining gap is filled
    with the next-ranked documents that fit, or with the cutoff document if that is closer to the target. Running totals
    are range-partitioned by rank to spread large sources across tasks. Random numbers are hashes of the seed, id and
    size, so results are deterministic regardless of partitioning.

    Null is treated as a regular source. Documents with a null or zero size get no copies, and long documents are never
    split. Rows of a source with the same id (including null) and size are all counted and sampled together. Existing
    columns with one of the four output names are replaced; others pass through. Empty input gives empty output.
    """
    size = F.zeroifnull("size").cast("bigint")
    mixture = _compute_sampling_params(
        materialize(docs.select("doc_id", "source", size.alias("size"))), config
    )
    temp_col = temp_column_name()
    params = F.col(temp_col)
    mixture = broadcast_if_small(mixture.select(F.struct("*").alias(temp_col)))
    rank = _sampling_rank(size, params["scale"], config)
    is_sampled = (rank < params["first_left_out"]) | F.array_contains(
        params["gap_fillers"], rank
    )
    copies = F.when(
        size > 0,
        params["whole_copies"] + F.coalesce(is_sampled, F.lit(False)).cast("int"),
    ).otherwise(0)
    new_cols = {
        "source_size": params["source_size"],
        "target": params["target"],
        "copies": copies,
        "taken": copies * size,
    }
    joined = docs.join(mixture, F.col("source").eqNullSafe(params["source"]))
    return with_struct_fields(
        joined, F.struct(*(value.alias(key) for key, value in new_cols.items()))
    ).drop(temp_col)


def explode_copies(mixed: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, dropping rows with zero copies."""
    temp_col = temp_column_name()
    return mixed.withColumn(
        temp_col, F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    ).drop(temp_col)


def _compute_sampling_params(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's target, guaranteed copies, probability scale factor and cutoff ranks."""
    # Decimal sums are exact, so the probabilities do not depend on the order in which tasks finish.
    mass = F.when(
        F.col("size") > 0, F.col("size") * config.priority(F.col("size"))
    ).cast("decimal(28,6)")
    sources = docs.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.sum(mass).cast("double").alias("mass")
    )
    sources = _with_targets(_with_weights(materialize(sources), config.weights), config)
    whole_copies = F.zeroifnull(F.floor(F.try_divide("target", "source_size")))
    sample_size = F.col("target") - whole_copies * F.col("source_size")
    scale = F.when(sample_size > 0, F.try_divide(sample_size, "mass"))
    sources = sources.withColumns(
        {"whole_copies": whole_copies, "wanted": sample_size, "scale": scale}
    )
    sampled_sources = broadcast_if_small(
        sources.filter(F.col("scale").isNotNull()).withColumnRenamed("source", "name")
    )
    ranked = docs.filter("size > 0").join(
        sampled_sources, F.col("source").eqNullSafe(F.col("name"))
    )
    ranked = ranked.groupBy(
        "source_no",
        "wanted",
        _sampling_rank(F.col("size"), F.col("scale"), config).alias("rank"),
    )
    return sources.join(
        _find_sample_cutoffs(ranked.agg(F.sum("size").alias("words"))),
        "source_no",
        "left",
    )


def _find_sample_cutoffs(ranked: DataFrame) -> DataFrame:
    """Find each source's cutoff rank (``first_left_out``) and the ranks that fill its gap (``gap_fillers``)."""
    gap = F.col("wanted") - F.col("before")
    excluded = _with_cumulative_words(ranked).filter(F.col("words") > gap)
    cutoffs = excluded.groupBy("source_no").agg(
        F.min("rank").alias("first_left_out"),
        F.min_by("words", "rank").alias("too_many"),
        F.max(gap).alias("gap"),
    )
    candidates = excluded.join(broadcast_if_small(cutoffs), "source_no").filter(
        "words <= gap OR rank = first_left_out"
    )
    return (
        _with_cumulative_words(candidates.drop("before"))
        .filter(
            F.col("before") <= F.col("too_many") + _MAX_GAP_CANDIDATES * F.col("gap")
        )
        .groupBy("source_no", "first_left_out", "gap")
        .agg(F.sort_array(F.collect_list(F.struct("rank", "words"))).alias("queue"))
        .select(
            "source_no",
            "first_left_out",
            _select_gap_fillers(F.col("queue"), F.col("gap")),
        )
    )


def _with_cumulative_words(ranked: DataFrame) -> DataFrame:
    """Add ``before``, the total word count of lower-ranked rows in the same source."""
    cumulative = with_offset(ranked, "before", ["source_no", "rank"], "words")
    starts = broadcast_if_small(
        cumulative.groupBy("source_no").agg(F.min("before").alias("start"))
    )
    return (
        cumulative.join(starts, "source_no")
        .withColumn("before", F.col("before") - F.col("start"))
        .drop("start")
    )


def _select_gap_fillers(candidates: Column, gap: Column) -> Column:
    """Greedily select ranks that fit the gap, or the oversized first candidate if that is closer to the target."""

    def make_state(remaining: Column, ranks: Column) -> Column:
        return F.struct(remaining.alias("left"), ranks.alias("ranks"))

    def add_if_fits(acc: Column, doc: Column) -> Column:
        updated = make_state(
            acc["left"] - doc["words"], F.array_append(acc["ranks"], doc["rank"])
        )
        return F.when(doc["words"] <= acc["left"], updated).otherwise(acc)

    def select_closest(acc: Column) -> Column:
        return F.when(
            acc["left"] <= candidates[0]["words"] - gap, acc["ranks"]
        ).otherwise(F.array(candidates[0]["rank"]))

    return F.aggregate(
        candidates,
        make_state(gap, F.array().cast("array<double>")),
        add_if_fits,
        select_closest,
    ).alias("gap_fillers")


def _sampling_rank(size: Column, scale: Column, config: MixConfig) -> Column:
    """Return random odds divided by inclusion odds. A probability >= 1 gives a rank <= 0, guaranteeing inclusion."""
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(config.seed), "doc_id", size), 12) + 0.5
    ) / 2.0**52
    probability = scale * config.priority(size)
    return uniform / (1 - uniform) * F.try_divide(1 - probability, probability)


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    numbered = with_offset(sources, "source_no", [F.asc_nulls_last("source")])
    if isinstance(weights, Mapping):
        weight_exprs = (
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return numbered.withColumn("weight", F.coalesce(*weight_exprs, F.lit(0.0)))
    weight_array = F.lit([float(weight) for weight in weights])
    return numbered.withColumn(
        "weight", F.get(weight_array, (F.col("source_no") % len(weights)).cast("int"))
    )


def _with_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add ``target`` by water-filling: raise the words per unit weight until uncapped sources absorb the excess."""
    cap = F.col("source_size") * config.max_copies
    level = 0.0
    while True:
        is_capped = F.col("weight") * level >= cap
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if (
            not uncapped_weight
            or (
                next_level := (config.budget * total_words - capped_words)
                / uncapped_weight
            )
            <= level
        ):
            return sources.withColumn(
                "target", F.least(F.col("weight") * level, cap.cast("double"))
            )
        level = next_level
