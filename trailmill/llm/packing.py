"""Pack document pieces into training sequences with little padding."""

import math
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailmill.functions.columns import floor_div, sum_or_zero
from trailmill.llm.packing_plan import Pattern, plan_packing
from trailmill.llm.tokenizing import ID_BYTES
from trailmill.scaling.numbering import with_offset
from trailmill.scaling.scratch import (
    materialize,
    scratch_tables,
    materialize_to_parquet,
)
from trailmill.schemas import literal_table

_SLOT_SCHEMA = (
    "units int, first_rank bigint, repeats bigint, first_sequence bigint, seat int"
)


def pack_pieces(
    pieces: DataFrame,
    window: int = 2_048,
    depth: int = 3,
    max_units: int = 256,
    max_padding: float = 0.01,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``(doc_id, start, length)`` pieces, e.g. from ``tokenize_and_split``.

    Lengths are rounded up to units, with at most ``max_units`` per window. Only the length histogram is collected, and
    only the resulting plan (``plan_packing``) is broadcast. Pieces of each length are ranked in hash order and assigned
    to the plan's slots by rank.

    A sequence is complete if its padding, measured in actual tokens, is at most ``max_padding`` of the window. The
    emptiest incomplete sequences are unpacked and their pieces split to fill the rest, so at most one sequence exceeds
    the padding limit for any input. Each part of a split piece gets its own ``start``, ``length`` and, if present,
    ``token_ids``. Sequences are numbered from 0, hold at most ``window`` tokens and have no gaps. The payload is
    shuffled once, after all assignments are known.

    Every row is packed once, including duplicates and rows with a null id; identical rows may swap positions between
    runs. Raises ValueError if a length is null or outside 1 to ``window``. Existing ``sequence_id`` and ``offset``
    columns are replaced; others pass through. Empty input gives empty output.
    """
    unit_size = math.ceil(window / max_units)
    capacity = window // unit_size
    wrapped = pieces.drop("sequence_id", "offset").select(F.struct("*").alias("piece"))
    payload = materialize_to_parquet(
        wrapped.withColumn("piece_no", F.monotonically_increasing_id()), "pieces"
    )
    length = F.col("piece.length")
    units = F.when(
        length.between(1, window),
        F.least(floor_div(length + unit_size - 1, unit_size), F.lit(capacity)),
    )
    sort_hash = F.xxhash64("piece.doc_id", "piece.start", length)
    metadata = payload.select(
        "piece_no", length, units.cast("int").alias("units"), sort_hash.alias("draw")
    )

    counts = dict(metadata.groupBy("units").count().collect())
    if None in counts:
        raise ValueError(f"{counts[None]} pieces have no length between 1 and {window}")
    histogram = np.array([counts.get(size, 0) for size in range(capacity + 1)])
    slots = literal_table(
        pieces.sparkSession,
        list(_seats(plan_packing(histogram, depth), histogram)),
        _SLOT_SCHEMA,
    )

    repeat_idx = F.col("rank") - F.col("first_rank")
    assigned = with_offset(metadata, "rank", ["units", "draw", "piece_no"]).join(
        F.broadcast(slots), "units"
    )
    assigned = assigned.filter(repeat_idx.between(0, F.col("repeats") - 1))
    assigned = assigned.withColumn("sequence_id", F.col("first_sequence") + repeat_idx)
    offset = F.sum("length").over(
        Window.partitionBy("sequence_id").orderBy("seat")
    ) - F.col("length")
    with scratch_tables(pieces.sparkSession, "packing") as materialize_temp:
        planned = materialize_temp(
            assigned.select("piece_no", "sequence_id", offset.alias("offset"), "length")
        )
        assignments = materialize(
            _fill_open_sequences(planned, window, math.floor(max_padding * window))
        )

    split_cols = {
        "start": F.col("piece.start") + F.col("skipped"),
        "length": F.col("length"),
    }
    if "token_ids" in pieces.columns:
        byte_span = (ID_BYTES * F.col("skipped") + 1).cast("int"), (
            ID_BYTES * F.col("length")
        ).cast("int")
        split_cols["token_ids"] = F.substring("piece.token_ids", *byte_span)
    piece_cols = (
        split_cols.get(name, F.col("piece")[name]).alias(name)
        for name in payload.schema["piece"].dataType.names
    )
    return payload.join(assignments.hint("shuffle_hash"), "piece_no").select(
        *piece_cols, "sequence_id", "offset"
    )


def assemble_sequences(
    packed: DataFrame, window: int = 2_048, pad_id: int = 0
) -> DataFrame:
    """Build ``(sequence_id, n_tokens, doc_ids, lengths, token_ids)`` from packed pieces that include ``token_ids``.

    Token ids are padded to ``window`` unless the token count is already a power of two. ``lengths`` defines the
    attention mask boundaries. Each aggregation group is one sequence, so it holds at most ``window`` token ids.

    Null ``doc_id`` values are kept in the list. If any piece has null ``token_ids``, so does its sequence. Other
    columns are ignored. Empty input gives no sequences.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "token_ids"))
    )
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    token_ids = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded_length = (
        F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens"))
        .otherwise(window)
        .cast("int")
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.length").alias("lengths"),
        F.rpad(
            token_ids,
            ID_BYTES * padded_length,
            F.lit(pad_id.to_bytes(ID_BYTES, "little")),
        ).alias("token_ids"),
    )


def _fill_open_sequences(
    planned: DataFrame, window: int, max_pad_tokens: int
) -> DataFrame:
    """Redistribute pieces from the emptiest sequences to fill the other open (incomplete) sequences.

    The evicted pieces and the free space are each laid out as consecutive token intervals. A binned range join finds
    the overlaps, each of which becomes one part. Returns ``(piece_no, skipped, length, sequence_id, offset)``.
    """
    used = F.col("used")
    piece_start = F.col("first")
    free_tokens = F.col("room")
    sizes = planned.groupBy("sequence_id").agg(F.sum("length").alias("used"))
    sizes = with_offset(sizes, "rank", [used.desc(), "sequence_id"])
    is_open = used < window - max_pad_tokens
    n_complete, open_tokens = sizes.agg(
        F.count_if(~is_open), sum_or_zero(F.when(is_open, used))
    ).first()
    is_retained = F.col("rank") < n_complete - (-open_tokens // window)
    ranked = planned.join(sizes, "sequence_id")

    def explode_bins(df: DataFrame, start: Column, size: Column) -> DataFrame:
        bins = F.sequence(floor_div(start, window), floor_div(start + size - 1, window))
        return df.withColumn("stretch", F.explode(bins))

    evicted = with_offset(
        ranked.filter(~is_retained), "first", ["rank", "offset"], "length"
    )
    free_ranges = with_offset(
        sizes.filter(is_retained & is_open).withColumn("room", window - used),
        "room_start",
        ["rank"],
        "room",
    )
    start = F.greatest(piece_start, "room_start")
    stop = F.least(piece_start + F.col("length"), F.col("room_start") + free_tokens)
    parts = (
        explode_bins(
            evicted.select("piece_no", piece_start, "length"),
            piece_start,
            F.col("length"),
        )
        .join(explode_bins(free_ranges, F.col("room_start"), free_tokens), "stretch")
        .filter((start < stop) & (floor_div(start, window) == F.col("stretch")))
        .select(
            "piece_no",
            start - piece_start,
            stop - start,
            "rank",
            used + start - F.col("room_start"),
        )
    )
    retained = ranked.filter(is_retained).select(
        "piece_no", F.lit(0), "length", "rank", "offset"
    )
    return retained.union(parts).toDF(
        "piece_no", "skipped", "length", "sequence_id", "offset"
    )


def _seats(
    plan: dict[Pattern, int], histogram: np.ndarray
) -> Iterator[tuple[int, ...]]:
    """Yield one ``_SLOT_SCHEMA`` row per pattern slot, mapping a range of piece ranks to a range of sequence ids."""
    next_rank = (np.cumsum(histogram) - histogram).tolist()
    first_sequence = 0
    for pattern, repeats in plan.items():
        for slot, units in enumerate(pattern):
            yield units, next_rank[units], repeats, first_sequence, slot
            next_rank[units] += repeats
        first_sequence += repeats
