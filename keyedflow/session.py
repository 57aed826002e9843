"""Session settings and job folders.

Jobs write their outputs under the session's checkpoint folder
(``spark.checkpoint.dir``), which on a cluster is a shared file system. Each run
gets a fresh sub-folder, so reruns never overwrite each other.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

# Settings every job in this library expects: UTC times, adaptive execution with
# skew splitting, Arrow transfer for the Python paths and RocksDB state for streams.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "keyedflow",
                  shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create or get a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if checkpoint_dir:
        conf["spark.checkpoint.dir"] = checkpoint_dir
    conf.update(extra_conf or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by the session's checkpoint setting."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that write tables need a shared folder")
    return root.rstrip("/")


def job_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of the job called ``name``."""
    return f"{checkpoint_root(spark)}/keyedflow/{name}/{uuid.uuid4().hex}"


def materialize(df):
    """Write ``df`` to the session's checkpoint folder and continue from there.

    Used where a narrow intermediate feeds several branches of a job (each
    running aggregate reads its input twice): the intermediate is computed
    once, and a lost executor restarts from the written copy instead of from
    the source tables.
    """
    return df.checkpoint(eager=True)


def ship_library_for_streams(spark: SparkSession) -> None:
    """As ``ship_library``, also for the Python process that prepares keyed state on the driver.

    That process doesn't see the files sent to executors, so it gets the
    package's folder through its environment.
    """
    ship_library(spark)
    own, environment = str(Path(__file__).resolve().parents[1]), spark.sparkContext.environment
    paths = [p for p in environment.get("PYTHONPATH", "").split(os.pathsep) if p]
    if own not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, own])


def ship_library(spark: SparkSession) -> None:
    """Send this package to the executors, once per Spark context.

    Functions that run in Python workers are loaded by module name, so the
    workers must be able to import the package.
    """
    context, package = spark.sparkContext, Path(__file__).resolve().parent
    if getattr(context, "_keyedflow_shipped", False):
        return
    archive = Path(tempfile.mkdtemp(prefix="keyedflow-")) / "keyedflow.zip"
    with zipfile.ZipFile(archive, "w") as z:
        for f in sorted(package.rglob("*")):
            if f.suffix in (".py", ".sql"):
                z.write(f, f.relative_to(package.parent))
    context.addPyFile(str(archive))
    context._keyedflow_shipped = True
