"""Size thresholds for choosing between equivalent execution strategies.

They are read from the Spark session and can be overridden with ``--conf`` or ``spark.conf.set``. They
never affect results.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class IntSetting:
    """An integer Spark session setting with a default value."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum on-disk size, in bytes, of a table that is broadcast for a join.
BROADCAST_BYTES = IntSetting("spark.legwork.broadcastBytes", 10 * 1024 * 1024)

# Maximum rows in a lookup table that is broadcast to Python workers, or to executors as a key filter.
BROADCAST_ROWS = IntSetting("spark.legwork.broadcastRows", 1_000_000)

# Row count above which a group, such as a journey, is split across tasks. It is low because the report
# repeats a journey's full itinerary on each of its rows. Set to -1 to skip the skew detection scan.
GROUP_ROWS = IntSetting("spark.legwork.groupRows", 10_000)

# Target rows per task for steps that hold an entire partition in memory.
TASK_ROWS = IntSetting("spark.legwork.taskRows", 200_000)

# Number of changes a stored table may accumulate before the most recent are compacted into one.
CHANGES_PER_SNAPSHOT = IntSetting("spark.legwork.changesPerSnapshot", 30)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, for compute-heavy steps whose input may be small."""
    configured = spark.conf.get("spark.sql.shuffle.partitions")
    return (
        int(configured)
        if configured.isdigit()
        else spark.sparkContext.defaultParallelism
    )
