"""Session settings and the shared working folder.

Jobs that write (targets, load records, stream checkpoints) keep their files under
the folder the cluster names in ``spark.checkpoint.dir``; on a cluster this
must be shared storage reachable from every executor.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

# Settings that suit the jobs in this library at any scale: adaptive query
# execution re-plans joins from runtime sizes, splits skewed partitions and
# coalesces small shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def cluster_conf(input_bytes: int, total_cores: int, partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Settings sized for a run that reads ``input_bytes`` on ``total_cores`` executor cores.

    Scan partitions of ``partition_bytes`` keep each task's input well inside
    executor memory. The initial number of shuffle partitions aims at the
    same size per partition, and at least two waves of tasks, and adaptive
    execution coalesces what turns out smaller. A partition more than five
    times the median (and over a quarter of ``partition_bytes``) counts as
    skewed and is split.
    """
    shuffle = max(2 * total_cores, -(-input_bytes // partition_bytes))
    return {
        **RECOMMENDED_CONF,
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(shuffle),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(partition_bytes // 4),
    }


def build_session(master: str | None = None, app_name: str = "tablewright",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or get a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared working folder, the same in every session with the same settings.

    This is the folder that ``spark.checkpoint.dir`` names, else the one set
    on the running context. When neither is set and Spark runs in local mode,
    a fresh folder is made; on a cluster an unset folder is an error, because
    a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured and not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
        sc.setCheckpointDir(configured or tempfile.mkdtemp(prefix="tablewright-"))
    # Spark keeps each session's checkpoints in a subfolder of its own.
    return (configured or sc.getCheckpointDir().rstrip("/").rsplit("/", 1)[0]).rstrip("/")


def workspace(spark: SparkSession, *parts: str) -> str:
    """A folder under the shared working folder, named by ``parts``."""
    return "/".join([shared_dir(spark), "tablewright", *parts])


def tag(text: str) -> str:
    """A short stable identifier for a path or name, usable in table names."""
    return hashlib.sha1(text.encode()).hexdigest()[:10]

