"""Consecutive global row numbering without a single-partition sort."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailmill.functions.columns import ColumnOrName
from trailmill.scaling.scratch import materialize
from trailmill.schemas import literal_table


def with_offset(
    df: DataFrame,
    output_col: str,
    order: Sequence[ColumnOrName],
    weight: str | None = None,
) -> DataFrame:
    """Add a column with the count, or total ``weight``, of all preceding rows in the given order.

    Rows are range-partitioned and sorted, and each partition is offset by the total of the preceding ones. Range
    boundaries are nondeterministic, so the sorted rows are checkpointed: a retried task must see the same partitions.
    """
    partitioned = materialize(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(
            {
                "range_no": F.spark_partition_id(),
                "slot": F.monotonically_increasing_id(),
            }
        )
    )
    # One row per partition, so the result is small enough to collect and broadcast.
    totals = sorted(
        partitioned.groupBy("range_no")
        .agg(F.min("slot"), F.sum(weight or F.lit(1)))
        .collect()
    )
    starts = accumulate((total for _, _, total in totals), initial=0)
    partition_offsets = literal_table(
        df.sparkSession,
        [
            (range_no, first_slot, start)
            for (range_no, first_slot, _), start in zip(totals, starts)
        ],
        "range_no int, first_slot bigint, range_start bigint",
    )
    if weight is None:
        local_offset = F.col("slot") - F.col("first_slot")
    else:
        local_offset = F.sum(weight).over(
            Window.partitionBy("range_no").orderBy("slot")
        ) - F.col(weight)
    offset = F.col("range_start") + local_offset
    return partitioned.join(F.broadcast(partition_offsets), "range_no").select(
        *df.columns, offset.alias(output_col)
    )
