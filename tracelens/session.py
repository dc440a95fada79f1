"""Session settings for running the analyses at scale.

``recommended_conf`` sizes shuffle partitions from the shuffled volume so that each
task handles about ``target_partition_bytes``; the rest switches on adaptive execution
(partition coalescing, skew-join splitting, runtime broadcast) and the RocksDB state
store for the streaming jobs. Callers that already own a session can apply the returned
settings themselves; :func:`build_session` does it for a new one.
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

MB = 1024 * 1024


def recommended_conf(
    input_bytes: int,
    total_cores: int,
    target_partition_bytes: int = 256 * MB,
    shuffled_bytes: int | None = None,
) -> dict[str, str]:
    """Settings for a job reading about ``input_bytes`` on ``total_cores`` executor cores.

    ``shuffled_bytes`` is what the largest shuffle writes; analyses combine rows before they
    shuffle, so a twentieth of the input is assumed.
    """
    shuffled_bytes = input_bytes // 20 if shuffled_bytes is None else shuffled_bytes
    # At least a few waves of tasks per core, and partitions near the target size.
    partitions = max(total_cores * 3, math.ceil(shuffled_bytes / target_partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * MB),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(256 * MB),
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 * MB),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.parquet.filterPushdown": "true",
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.session.timeZone": "UTC",
    }


def build_session(app_name: str, input_bytes: int, total_cores: int, **overrides: str) -> SparkSession:
    """A session configured with :func:`recommended_conf` plus ``overrides``."""
    builder = SparkSession.builder.appName(app_name)
    conf = recommended_conf(input_bytes, total_cores)
    conf.update(overrides)
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
