"""A Spark session configured for the catalogue jobs.

On a cluster the session usually comes from the platform; these settings are the ones the jobs rely on:
adaptive execution (runtime join choice, partition coalescing, skew-join splitting), UTC time and no UI.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

TARGET_PARTITION_BYTES = 128 * 1024 * 1024

DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Shuffle partitions aim at this size after coalescing; a skewed one over 4x the median is split.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(TARGET_PARTITION_BYTES),
    "spark.sql.files.maxPartitionBytes": str(TARGET_PARTITION_BYTES),
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def suggested_shuffle_partitions(input_bytes: int, cores: int, target: int = TARGET_PARTITION_BYTES) -> int:
    """Initial shuffle partitions for a job reading ``input_bytes``: enough for ``target``-sized partitions
    and at least two waves of ``cores`` tasks. Adaptive execution coalesces the small ones at run time,
    so erring high is cheap while erring low makes tasks spill."""
    return max(2 * cores, -(-input_bytes // target))


def build_session(
    app: str = "filmlake",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    for k, v in DEFAULTS.items():
        b = b.config(k, v)
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in (conf or {}).items():
        b = b.config(k, v)
    return b.getOrCreate()
