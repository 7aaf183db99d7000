"""Session helpers: a tuned SparkSession and the shared folder for written tables."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings every job in this library is written for: adaptive execution
# (runtime broadcast decisions from measured sizes, skew-join splitting,
# partition coalescing) and UTC timestamps.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}

# Codec of written tables: about a quarter smaller than Spark's default.
COMPRESSION = "zstd"


def build_session(master: str | None = None, app_name: str = "starcube",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or get a SparkSession with the library's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    quiet = {"spark.ui.enabled": "false", "spark.ui.showConsoleProgress": "false"}
    for key, value in {**RECOMMENDED_CONF, **quiet, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by all executors where jobs write tables and stream state.

    It is read from the session's ``spark.checkpoint.dir`` setting, or from
    the checkpoint folder set on the SparkContext.  Only a local-mode session
    without either gets a fresh temporary folder, which is then also set as
    its checkpoint folder; a cluster session without the setting is an error,
    because a machine-local folder would not be visible to the executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="starcube-")
        sc.setCheckpointDir(folder)
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set: configure a folder shared by the cluster"
    )


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete ``path`` and all below it in whatever file system holds it; nothing happens if it is absent.

    Callers pass only folders that they created themselves.
    """
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder for one job's tables or state."""
    return "/".join([shared_dir(spark), "starcube", *parts])
