"""Session helpers.

``build_session`` is what the command line and the tests use.  Library
operators never build sessions: they take DataFrames, or a session passed in.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

_LOCAL_ROOT: str | None = None

# Settings the jobs are designed for.  AQE re-plans joins from runtime sizes
# (so growing dimensions are broadcast only when they are measured small) and
# splits skewed shuffle partitions of sort-merge joins.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str = "local[*]", app_name: str = "merchrank",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Build (or get) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for stage outputs and checkpoints.

    Reads ``spark.checkpoint.dir`` from the session (the cluster's shared
    folder).  Only when it is unset in a local session, a folder under the
    system temporary directory is chosen once per process and registered as
    the checkpoint directory.  On a cluster, executors could not share such a
    folder, so there an unset folder is an error.
    """
    global _LOCAL_ROOT
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.split("[")[0] == "local":
        raise ValueError("set spark.checkpoint.dir to a folder that the driver "
                         "and all executors share")
    if _LOCAL_ROOT is None:
        import tempfile
        _LOCAL_ROOT = tempfile.mkdtemp(prefix="merchrank-")
    spark.sparkContext.setCheckpointDir(_LOCAL_ROOT)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder under the checkpoint root for one run of ``job``."""
    return f"{checkpoint_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as a new table under the checkpoint root and read it back.

    Cuts the lineage like ``checkpoint()``, but keeps the rows in columns and
    gives the planner their measured size.
    """
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
