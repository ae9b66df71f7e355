"""Size thresholds at which a job switches execution strategy.

They do not affect results.
Each is an ordinary Spark setting, for example ``--conf spark.trailmill.maxGroupRows=200000``.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Limit:
    key: str
    default: int
    lowest: int = 1

    def of(self, spark: SparkSession) -> int:
        """Return the session's configured value or the default, validated against the minimum."""
        value = int(spark.conf.get(self.key, str(self.default)))
        if value < self.lowest:
            raise ValueError(f"{self.key} must be at least {self.lowest}, not {value}")
        return value


# Maximum rows of an ordered group, such as a recording, sorted in one task. Larger groups are split.
MAX_GROUP_ROWS = Limit("spark.trailmill.maxGroupRows", 50_000, lowest=2)
# Maximum rows per side compared pairwise in one task. Hot keys with more rows are split or refined.
MAX_ROWS_PER_KEY = Limit("spark.trailmill.maxCrowdRows", 256)
# Maximum graph edges held in memory by one task. Larger graphs are contracted or sharded.
MAX_TASK_EDGES = Limit("spark.trailmill.maxTaskEdges", 250_000)
# Maximum side length, in node spacings, of a region whose street graph is built in one task.
MAX_REGION_SPACINGS = Limit("spark.trailmill.maxRegionSpacings", 96)
# Maximum points in such a region for one task to trace its steps. Above this, tracing is distributed.
MAX_REGION_POINTS = Limit("spark.trailmill.maxRegionPoints", 2_000_000)
# Maximum rows of join keys to broadcast (tens of megabytes). Larger inputs are shuffled.
MAX_BROADCAST_ROWS = Limit("spark.trailmill.maxBroadcastRows", 500_000, lowest=0)
# Maximum positions to broadcast in a nearest-neighbour search. Larger inputs are searched with joins.
MAX_BROADCAST_SITES = Limit("spark.trailmill.maxBroadcastSites", 5_000, lowest=0)
# Maximum points of a recording per streaming state row. Must not change between runs of a stream.
MAX_STATE_POINTS = Limit("spark.trailmill.maxStatePoints", 1_024)
# Maximum bytes of a text file per task when counting or numbering lines. Larger files are read in parallel splits.
MAX_WHOLE_FILE_BYTES = Limit("spark.trailmill.maxWholeFileBytes", 8 * 1024 * 1024)
# Maximum user-place scores summed per task, on average. Larger inputs are spread over more tasks.
MAX_TASK_SCORES = Limit("spark.trailmill.maxTaskScores", 2_000_000)
# Maximum names from a directory listing that a task buffers before emitting them.
MAX_PAGE_NAMES = Limit("spark.trailmill.maxPageNames", 1_024)
