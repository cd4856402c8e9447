"""Session settings every document job relies on, and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

#: Document times are written with a literal ``Z``; rendering them in UTC makes that true.
SESSION_TIME_ZONE = "UTC"


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC and keep adaptive execution on.

    Adaptive execution lets Spark pick broadcast joins from measured stage sizes, coalesce
    small shuffle partitions and split skewed join partitions at run time.
    """
    spark.conf.set("spark.sql.session.timeZone", SESSION_TIME_ZONE)
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Published collections, keyed tables and stream checkpoints live below it unless a caller
    passes its own location. Raises when the session names no such folder.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; pass an explicit location or configure a shared folder"
        )
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, not yet existing folder below the shared root, for one run of one job."""
    return f"{shared_root(spark)}/docforge/{purpose}/{uuid.uuid4().hex}"
