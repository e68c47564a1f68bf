"""Size thresholds for performance tuning. They are read from the session config and never affect results."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class SizeSetting:
    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        size = int(spark.conf.get(self.key, str(self.default)))
        if size < 1:
            raise ValueError(f"{self.key} must be at least 1, got {size}")
        return size


# Skew threshold: a key with at most this many rows is never split across tasks.
HOT_KEY_ROWS = SizeSetting("spark.candleworks.hotKeyRows", 50_000)

# Maximum measured size of a lookup table for a broadcast join.
BROADCAST_BYTES = SizeSetting("spark.candleworks.broadcastBytes", 64 << 20)

# On-disk bytes per shuffle partition in each micro-batch when an order-independent job streams a table.
REPLAY_PARTITION_BYTES = SizeSetting(
    "spark.candleworks.replayPartitionBytes", 128 << 20
)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
