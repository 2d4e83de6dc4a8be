"""Session settings for running the jobs on a cluster or locally.

The jobs rely on adaptive query execution: it coalesces small shuffle
partitions, switches joins to broadcast when a side turns out small at run
time (a size-checked broadcast), and splits skewed join partitions such as
those of the bank's clearing account.  Partition sizes are chosen so that a
task's share of a shuffle fits comfortably in executor memory.
"""

from __future__ import annotations

import math

MB = 1024 * 1024


def cluster_conf(input_bytes: int, total_cores: int, target_partition_bytes: int = 256 * MB,
                 broadcast_bytes: int = 64 * MB) -> dict[str, str]:
    """Settings for a cluster reading about ``input_bytes`` with ``total_cores`` task slots.

    The initial shuffle partition count gives every partition about
    ``target_partition_bytes`` of input (at least three waves of tasks);
    AQE then coalesces partitions that turn out small.  Joins broadcast a
    side only when its measured size is below ``broadcast_bytes``.
    ``spark.checkpoint.dir`` is left to the cluster: it must name a folder
    shared by all executors.  Checkpoints there are removed once a session no longer needs them.
    """
    partitions = max(3 * total_cores, math.ceil(input_bytes / target_partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(broadcast_bytes),
        "spark.sql.autoBroadcastJoinThreshold": str(broadcast_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(min(target_partition_bytes, 512 * MB)),
        "spark.sql.session.timeZone": "UTC",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }


def local_conf(cores: int = 8) -> dict[str, str]:
    """Settings for a single-machine session (tests, small extracts)."""
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
    }
