"""Library-specific Spark settings. They affect execution plans but never change results."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    name: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.name, str(self.default)))


# Minimum rows per block; the block size scales with the data. A group larger than two blocks is treated as skewed.
MIN_BLOCK_ROWS = Setting("spark.starmart.minBlockRows", 20_000)

# Maximum number of keys to broadcast as a scan filter. Each key is sent as an 8-byte hash.
MAX_BROADCAST_KEYS = Setting("spark.starmart.maxBroadcastKeys", 2_000_000)

# Target rows per task when grouping large inputs. More data increases the task count rather than the task size.
TASK_ROWS = Setting("spark.starmart.taskRows", 500_000)
