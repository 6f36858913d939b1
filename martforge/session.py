"""Session-level helpers: where the warehouse lives and how to build a local session."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "spark.martforge.warehouse.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and written tables.

    ``spark.checkpoint.dir`` is read from the session. Only a local session with no
    setting gets a fresh folder of its own (as in tests); a cluster without one is
    a configuration error, because a machine-local folder would lose state when an
    executor is replaced.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    context_dir = spark.sparkContext.getCheckpointDir()
    if configured and not context_dir:
        # named in the session after the context started: let checkpoint() use it too
        spark.sparkContext.setCheckpointDir(configured)
    configured = configured or context_dir
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    local = tempfile.mkdtemp(prefix="martforge-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def warehouse_root(spark: SparkSession) -> str:
    """Root folder of written tables: ``spark.martforge.warehouse.dir`` or a folder under the shared dir."""
    configured = spark.conf.get(WAREHOUSE_CONF, None)
    if configured:
        return configured.rstrip("/")
    return f"{shared_dir(spark)}/martforge-warehouse"


def run_root(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job that replays a sequence of table versions."""
    return f"{warehouse_root(spark)}/runs/{job}-{uuid.uuid4().hex[:12]}"


def local_session(cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session tuned for small data: adaptive execution on, UTC, no UI."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("martforge")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
