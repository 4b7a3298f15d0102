"""Size thresholds that select an execution plan. Each is a Spark setting; none affects results."""

from typing import NamedTuple

from pyspark.sql import SparkSession


class ConfigLimit(NamedTuple):
    """A Spark config key and its default value."""

    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the value configured in the session, or the default."""
        return int(spark.conf.get(self.setting, str(self.default)))


# Maximum rows per group that a single task sorts or holds in memory.
MAX_GROUP_ROWS = ConfigLimit("spark.plenaria.maxGroupRows", 250_000)
# Maximum members per group for which a single task generates all pairs.
MAX_PAIRED_MEMBERS = ConfigLimit("spark.plenaria.maxPairedMembers", 256)
# Maximum transcripts per council joined to the roster under a single join key.
MAX_TEXTS_PER_KEY = ConfigLimit("spark.plenaria.maxTextsPerKey", 200)
# Maximum aliases per council attached to each transcript row.
MAX_ALIASES_PER_ROW = ConfigLimit("spark.plenaria.maxAliasesPerRow", 1000)
# Maximum size in bytes for broadcasting data such as the aliases of all councils.
MAX_BROADCAST_BYTES = ConfigLimit("spark.plenaria.maxBroadcastBytes", 32 * 2**20)
# Target partition size in bytes when sorting and writing a full table.
TARGET_PARTITION_BYTES = ConfigLimit("spark.plenaria.pieceBytes", 64 * 2**20)
# Maximum number of word weights that each task holds in memory instead of joining.
MAX_CARRIED_WORDS = ConfigLimit("spark.plenaria.maxCarriedWords", 250_000)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
