"""Session settings and the shared work folder.

Jobs that persist state (complaint tables, alarm outboxes, exports) write
under the cluster's shared checkpoint folder, ``spark.checkpoint.dir``, so
that every executor and a restarted driver see the same files.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

# Settings the jobs are tuned for; a cluster sizes shuffle partitions itself.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the session names none, a local-mode session (where this machine is
    the whole cluster) gets a fresh folder of its own; any other session
    raises, since a machine-local folder would not be visible to the other
    executors of a cluster.
    """
    # The context adds a random folder of its own to the one it is given, which
    # would hide earlier state; the folder above it stays the same.
    found = spark.conf.get("spark.checkpoint.dir", None)
    if not found and spark.sparkContext.getCheckpointDir():
        found = spark.sparkContext.getCheckpointDir().rstrip("/").rpartition("/")[0]
    if not found and spark.sparkContext.master.startswith("local"):
        found = tempfile.mkdtemp(prefix="loomwatch-")
    if not found:
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by the cluster; the jobs "
            "keep their tables and alarm state there"
        )
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(found)
    return found.rstrip("/")


def work_dir(spark: SparkSession, job: str, data_dir: str | None = None) -> str:
    """Folder of one job's persisted outputs under the shared folder.

    Outputs of different input folders are kept apart by a short digest of
    the input path.
    """
    base = f"{checkpoint_dir(spark)}/loomwatch/{job}"
    if data_dir is None:
        return base
    digest = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{base}/{digest}"
