"""Spark session settings for running the jobs, and the shared work folder."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the jobs rely on: UTC wall-clock timestamps, adaptive execution
# (runtime coalescing, skew splitting and broadcast conversion) and the ANSI
# default left on.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app: str = "saleslake", shuffle_partitions: int | None = None, extra=None):
    """Create or get a session with the job settings; ``master`` only for local runs."""
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    for k, v in JOB_CONF.items():
        b = b.config(k, v)
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in (extra or {}).items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set with ``setCheckpointDir``).

    Jobs that cut lineage or keep streaming state write below it. It must be
    storage every executor can reach; the jobs never fall back to a local
    temporary folder.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(d)
    return d.rstrip("/")


def ship_by_value(*modules) -> None:
    """Serialize the given modules' functions by value in Python tasks.

    Functions run in Python workers (``mapInPandas`` and friends) are normally
    pickled by reference, which needs the package installed on every
    executor. Shipping the few modules that hold such functions by value
    makes the jobs run wherever PySpark itself runs.
    """
    from pyspark import cloudpickle

    for m in modules:
        cloudpickle.register_pickle_by_value(m)
