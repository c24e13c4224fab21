"""Spark session settings and the shared folder jobs write into.

Jobs never pick a machine-local folder themselves: anything they materialise
(history tables, serving views, stream checkpoints, archives) goes under a root
the caller passes, and the per-query entry points derive that root from the
cluster's shared checkpoint folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

SESSION_CONF = {
    # Every time-of-day text and day boundary in the library is UTC.
    "spark.sql.session.timeZone": "UTC",
    # Runtime re-planning: coalesce small shuffle partitions, split skewed
    # join partitions, and switch to a broadcast join only when the measured
    # side is under the broadcast threshold.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # An overwrite replaces all of the partition it names: a rerun that yields
    # fewer output days leaves nothing of the earlier run behind.
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.ui.enabled": "false",
    # Checkpoints that no plan refers to any more are removed.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "arbline",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None,
                  persistent_catalog: bool = False) -> SparkSession:
    """Create (or reuse) a session with the library's settings.

    With ``persistent_catalog`` the session uses the Hive metastore, so the
    registered archive tables outlive the session; otherwise the catalog is
    in memory.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    if persistent_catalog:
        builder = builder.enableHiveSupport()
    conf = dict(SESSION_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_sql_conf(spark: SparkSession) -> None:
    """Set the runtime SQL settings the jobs rely on, on an existing session."""
    for key, value in SESSION_CONF.items():
        if key.startswith("spark.sql."):
            spark.conf.set(key, value)


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session."""
    directory = spark.sparkContext.getCheckpointDir()
    if not directory:
        directory = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not directory:
        raise RuntimeError(
            "no shared folder configured: set spark.checkpoint.dir "
            "(or SparkContext.setCheckpointDir) to a folder every executor can reach")
    return directory.rstrip("/")


def new_workspace(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared root for one run's written tables."""
    return f"{shared_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and read it back.

    Used where a derived table feeds several branches of one plan (for example
    opportunities joined to both trade legs): without it each branch would
    recompute it from the raw archive, and a lost executor would send the job
    back there too.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)
