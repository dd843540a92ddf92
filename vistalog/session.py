"""Session settings for running the jobs on large inputs.

The jobs rely on adaptive execution: shuffles start with enough partitions
for the largest stage, adaptive execution coalesces small ones and splits
skewed ones, and joins against small tables turn into broadcasts once their
measured size is known.  :func:`scale_settings` sizes the initial shuffle
partitions and input splits for a given input size; :func:`apply_defaults`
sets them on a session, leaving any value the cluster already set alone.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Target bytes per shuffle partition and per input split.
PARTITION_BYTES = 256 * 1024 * 1024


def scale_settings(input_bytes: int, cores: int = 0) -> dict[str, str]:
    """Settings for jobs reading about ``input_bytes`` of logs.

    Shuffle partitions are sized so that even a stage carrying the whole
    input keeps partitions near 256 MB (at least twice the core count);
    adaptive execution merges them when a stage carries less.
    """
    partitions = max(2 * max(cores, 1), -(-input_bytes // PARTITION_BYTES), 200)
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(PARTITION_BYTES // 2),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(PARTITION_BYTES),
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }


def apply_defaults(spark: SparkSession, input_bytes: int = 0) -> dict[str, str]:
    """Set :func:`scale_settings` on ``spark`` for keys not given at launch.

    Returns the settings it applied.
    """
    launched = spark.sparkContext.getConf()
    applied = {}
    for key, value in scale_settings(input_bytes, spark.sparkContext.defaultParallelism).items():
        if not launched.contains(key):
            spark.conf.set(key, value)
            applied[key] = value
    return applied
