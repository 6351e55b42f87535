"""Session settings and the shared work folder the jobs write to."""

from __future__ import annotations

import gc
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for. Adaptive execution re-plans joins from measured sizes
# (a broadcast only when the shuffled side proved small) and splits skewed partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **conf: str) -> SparkSession:
    """A session with the recommended settings, for local runs and tests."""
    builder = SparkSession.builder.master(master).appName("tracklake")
    settings = dict(RECOMMENDED_CONF)
    settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings["spark.ui.enabled"] = "false"
    settings["spark.ui.showConsoleProgress"] = "false"
    settings.update(conf)
    for k, v in settings.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    It is the checkpoint folder the cluster names in ``spark.checkpoint.dir``. Only a
    local session without one gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        configured = tempfile.mkdtemp(prefix="tracklake-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished rounds.

    Spark removes them once the JVM has collected the plans that made them. A loop of many small
    shuffles can otherwise fill disks long before memory runs short.
    """
    gc.collect()
    spark._jvm.System.gc()


def state_root(spark: SparkSession) -> str:
    """The shared folder for what later applications have to find again: catalogs, stream
    progress and published data.

    It is ``spark.tracklake.state.dir`` if set, or else the configured ``spark.checkpoint.dir``
    itself. (The folder that Spark makes inside it for checkpoints is new for every
    application.) A local session with neither uses its own checkpoint folder.
    """
    for key in ("spark.tracklake.state.dir", "spark.checkpoint.dir"):
        if configured := spark.conf.get(key, None):
            return configured
    return work_root(spark)


def work_dir(spark: SparkSession, purpose: str, key: str | None = None) -> str:
    """A folder under the state root: ``purpose/key``, or a fresh unique one without a key."""
    return f"{state_root(spark).rstrip('/')}/tracklake/{purpose}/{key or uuid.uuid4().hex}"


def source_key(path: str) -> str:
    """A stable folder name for an input location, so reruns over it share outputs."""
    import hashlib

    return hashlib.sha1(path.rstrip("/").encode()).hexdigest()[:16]
