"""Session settings and the shared working folder.

The settings are the ones the operators are planned for: adaptive execution
with skew-join splitting (one QC subject holds a large share of all rows) and
runtime filters, and no web UI.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128MB",
    "spark.sql.files.maxPartitionBytes": "256MB",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

TARGET_PARTITION_BYTES = 128 * 1024 * 1024


def shuffle_partitions_for(input_bytes: int, target_bytes: int = TARGET_PARTITION_BYTES,
                           minimum: int = 200) -> int:
    """Initial shuffle partitions so each holds about target_bytes of the input.

    Adaptive execution coalesces small partitions afterwards, so erring high
    is cheap, while too few partitions spill or fail at scale: 100 TB of input
    gives about 800,000 partitions of 128 MB.
    """
    return max(minimum, -(-int(input_bytes) // int(target_bytes)))


def build_session(master: str | None = None, app_name: str = "cohortlab",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the operators assume.

    On a cluster, pass shuffle_partitions=shuffle_partitions_for(input bytes);
    adaptive execution then coalesces the partitions a job does not need.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (spark.checkpoint.dir).

    When the session names none (a local test session), a private folder is
    created and registered, so checkpoint() and work tables still have a home. On
    a cluster that folder would be out of the executors' reach, so there the
    setting is required.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            return current
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="cohortlab-ck-")
        sc.setCheckpointDir(root)
        return root
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared checkpoint root for one run."""
    root = checkpoint_root(spark)
    return _join(root, f"cohortlab-{purpose}-{uuid.uuid4().hex}")


def _join(root: str, name: str) -> str:
    if "://" in root:
        return root.rstrip("/") + "/" + name
    return os.path.join(root, name)
