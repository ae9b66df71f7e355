"""Skew-tolerant window functions over groups of any size.

A Spark window processes a whole group in one task. That works for typical recordings, but not for
a logger that never closed its file. ``OrderedGroups.measure`` computes the group sizes once. If all groups
are small, every method uses a plain window. Otherwise only the oversized groups are split into blocks
of adjacent order values. The window runs within each block, and one summary row per block carries state
to the next. The summaries are themselves ordered groups and are split recursively if they are too large.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from trailmill.functions.columns import floor_div
from trailmill.scaling.joins import broadcast_if_small
from trailmill.scaling.scratch import materialize
from trailmill.schemas import Table, literal_table
from trailmill.settings import MAX_BROADCAST_ROWS, MAX_GROUP_ROWS

# Takes the sorted rows of complete chunks and the start index of each chunk.
ChunkFunction = Callable[[pd.DataFrame, np.ndarray], pd.DataFrame]


@dataclass(frozen=True)
class OrderedGroups:
    """Window plan for rows grouped by non-null ``keys`` and ordered by an integer that is unique within a group.

    An instance is valid for the DataFrame passed to ``measure`` and any subset of its rows. If ``blocks``
    is set, it splits the groups in ``long_keys``, or all groups if ``long_keys`` is None.
    """

    keys: tuple[str, ...]
    order: str
    block_rows: int
    blocks: OrderedGroups | None = None
    long_keys: DataFrame | None = None

    @classmethod
    def measure(cls, df: DataFrame, keys: Sequence[str], order: str) -> OrderedGroups:
        """Choose the plan from the group sizes. This runs a job that reads only the key columns."""
        spark = df.sparkSession
        block_rows = MAX_GROUP_ROWS.of(spark)
        broadcast_limit = MAX_BROADCAST_ROWS.of(spark)
        long_keys = (
            df.groupBy(*keys).count().filter(F.col("count") > block_rows).select(*keys)
        )
        collected_keys = long_keys.take(broadcast_limit + 1)
        if not collected_keys:
            return cls(tuple(keys), order, block_rows)
        if len(collected_keys) <= broadcast_limit:
            long_keys = F.broadcast(
                literal_table(
                    spark, collected_keys, Table.like("long_keys", long_keys).ddl
                )
            )
        else:
            long_keys = materialize(long_keys)
        block_col = f"{order}_block"
        blocks = df.select(
            *keys, floor_div(order, block_rows).alias(block_col)
        ).distinct()
        blocks = materialize(blocks.join(long_keys, list(keys), "left_semi"))
        return cls(
            tuple(keys),
            order,
            block_rows,
            replace(cls.measure(blocks, keys, block_col), long_keys=None),
            long_keys,
        )

    @property
    def is_split(self) -> bool:
        return self.blocks is not None

    def apart(
        self, df: DataFrame, transform: Callable[[OrderedGroups, DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply ``transform(order, df)`` separately to regular groups and any oversized groups, and union the results.

        The methods below do this automatically. Wrapping several in one call lets the regular groups share one shuffle.
        """
        if self.long_keys is None:
            return transform(self, df)
        regular_df, oversized_df = (
            df.join(self.long_keys, self.long_keys.columns, how).select(*df.columns)
            for how in ("anti", "semi")
        )
        unsplit_plan = OrderedGroups(self.keys, self.order, self.block_rows)
        split_plan = replace(self, long_keys=None)
        return transform(unsplit_plan, regular_df).unionByName(
            transform(split_plan, materialize(oversized_df))
        )

    def within(self, *keys: str) -> OrderedGroups:
        """Return a plan with additional grouping keys and the same ordering."""
        return replace(
            self,
            keys=(*self.keys, *keys),
            blocks=self.blocks and self.blocks.within(*keys),
        )

    def colocate(self, df: DataFrame) -> DataFrame:
        """Repartition by key, unless the plan is split, so that an aggregation and a later window share one exchange."""
        return df if self.is_split else df.repartition(*self.keys)

    def settle(self, df: DataFrame) -> DataFrame:
        """Checkpoint an expensive DataFrame if the plan is split, since a split plan reads its input twice."""
        return materialize(df) if self.is_split else df

    def with_previous(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Add ``prev_<column>`` from the previous row; null on a group's first row."""
        return self._with_neighbour(df, columns, "prev_", F.lag, F.max_by)

    def with_next(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Add ``next_<column>`` from the next row; null on a group's last row."""
        return self._with_neighbour(df, columns, "next_", F.lead, F.min_by)

    def with_position(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a 1-based row number within each group."""
        if self.is_split:
            return self.with_running_sum(df, output_col, F.lit(1))
        return df.withColumn(
            output_col, F.row_number().over(self._window).cast("bigint")
        )

    def with_running_sum(
        self, df: DataFrame, output_col: str, value: Column
    ) -> DataFrame:
        """Add the running sum of a non-null value within each group, including the current row."""
        if self.long_keys is not None:
            return self.apart(
                df,
                lambda order, subset: order.with_running_sum(subset, output_col, value),
            )
        running_sum = F.sum(value).over(
            self._window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        if not self.is_split:
            return df.withColumn(output_col, running_sum)
        block_sum_col, total_col, offset_col = (
            f"{self.blocks.order}_{suffix}" for suffix in ("own", "total", "carried")
        )
        blocked = self._blocked(df)
        block_sums = blocked.groupBy(*self._partition).agg(
            F.sum(value).alias(block_sum_col)
        )
        block_offsets = (
            self.blocks.with_running_sum(block_sums, total_col, F.col(block_sum_col))
            .select(
                *self._partition,
                (F.col(total_col) - F.col(block_sum_col)).alias(offset_col),
            )
            .filter(F.col(offset_col) != 0)
        )
        return (
            blocked.join(block_offsets, self._partition, "left")
            .withColumn(output_col, running_sum + F.coalesce(offset_col, F.lit(0)))
            .drop(self.blocks.order, offset_col)
        )

    def with_totals(self, df: DataFrame, aggregates: Mapping[str, Column]) -> DataFrame:
        """Add group-level aggregates to each row."""
        if not self.is_split:
            window = Window.partitionBy(*self.keys)
            return df.withColumns(
                {name: value.over(window) for name, value in aggregates.items()}
            )
        totals = df.groupBy(*self.keys).agg(
            *(value.alias(name) for name, value in aggregates.items())
        )
        return df.join(broadcast_if_small(totals), list(self.keys))

    @property
    def piece_keys(self) -> tuple[str, ...]:
        """The columns that uniquely identify a chunk returned by ``pieces``."""
        return (*self.keys, "piece") if self.is_split else self.keys

    def pieces(self, df: DataFrame, before: int = 0, after: int = 0) -> DataFrame:
        """Split groups into chunks of ``block_rows`` rows, numbered from 0 in the ``piece`` column.

        Each chunk also gets copies of the ``before`` preceding and ``after`` following rows, with ``is_own`` false.
        """
        if not self.is_split:
            return df.withColumns(
                {"piece": F.lit(0).cast("bigint"), "is_own": F.lit(True)}
            )
        row_index = F.col("piece_position") - 1
        first_chunk = F.greatest(
            floor_div(row_index - after, self.block_rows), F.lit(0)
        )
        return (
            self.with_position(df, "piece_position")
            .withColumn(
                "piece",
                F.explode(
                    F.sequence(
                        first_chunk, floor_div(row_index + before, self.block_rows)
                    )
                ),
            )
            .withColumn(
                "is_own", F.col("piece") == floor_div(row_index, self.block_rows)
            )
            .drop("piece_position")
        )

    def map_pieces(
        self, chunks: DataFrame, chunk_fn: ChunkFunction, schema: str
    ) -> DataFrame:
        """Apply a vectorised function to batches of complete chunks.

        There are many short recordings, so the overhead of one Python call per recording would dominate.
        """

        def process_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            return (
                chunk_fn(batch, starts)
                for batch, starts in _align_batches_to_chunks(batches)
            )

        # A window guarantees that each chunk is in a single partition. A repartition does not: Spark optimizes
        # it away after a join on the same keys, and may then convert that join to a broadcast join.
        is_chunk_start = (
            F.row_number().over(
                Window.partitionBy(*self.piece_keys).orderBy(self.order)
            )
            == 1
        )
        sorted_chunks = chunks.withColumn(
            "opens_piece", is_chunk_start
        ).sortWithinPartitions(*self.piece_keys, self.order)
        return sorted_chunks.mapInPandas(process_batches, schema)

    @property
    def _partition(self) -> list[str]:
        return [*self.keys, self.blocks.order] if self.is_split else list(self.keys)

    @property
    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self._partition).orderBy(self.order)

    def _blocked(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.blocks.order, floor_div(self.order, self.block_rows))

    def _with_neighbour(
        self,
        df: DataFrame,
        columns: Sequence[str],
        prefix: str,
        shift_fn: Callable,
        boundary_agg: Callable,
    ) -> DataFrame:
        if self.long_keys is not None:
            return self.apart(
                df,
                lambda order, subset: order._with_neighbour(
                    subset, columns, prefix, shift_fn, boundary_agg
                ),
            )
        window = self._window
        if not self.is_split:
            return df.withColumns(
                {prefix + name: shift_fn(name).over(window) for name in columns}
            )
        boundary_col = f"{self.blocks.order}_edge"
        neighbour_col = prefix + boundary_col
        values = F.struct(*columns)
        blocked = self._blocked(df)
        boundaries = blocked.groupBy(*self._partition).agg(
            boundary_agg(values, self.order).alias(boundary_col)
        )
        block_neighbours = self.blocks._with_neighbour(
            boundaries, [boundary_col], prefix, shift_fn, boundary_agg
        )
        return (
            blocked.join(
                block_neighbours.drop(boundary_col).filter(
                    F.col(neighbour_col).isNotNull()
                ),
                self._partition,
                "left",
            )
            .withColumn(
                neighbour_col, F.coalesce(shift_fn(values).over(window), neighbour_col)
            )
            .withColumns(
                {prefix + name: F.col(neighbour_col)[name] for name in columns}
            )
            .drop(self.blocks.order, neighbour_col)
        )


def _align_batches_to_chunks(
    batches: Iterator[pd.DataFrame],
) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """Realign sorted batches so that no chunk spans a batch boundary."""
    remainder = None
    for batch in batches:
        batch = pd.concat([remainder, batch], ignore_index=True)
        starts = np.flatnonzero(batch["opens_piece"])
        remainder = batch.iloc[starts[-1] :].reset_index(drop=True)
        if len(starts) > 1:
            yield batch.iloc[: starts[-1]], starts[:-1]
    if remainder is not None and len(remainder):
        yield remainder, np.zeros(1, dtype=np.int64)
