"""Session settings the jobs rely on, and the shared folder they write to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings a deployment should give the session; the jobs never change them on their own.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}

# Additional settings for inputs of many terabytes on a large cluster.  Scan splits and
# post-shuffle partitions of about 256 MB keep every task well inside executor memory; a
# generous initial shuffle width lets adaptive execution coalesce instead of spilling; a
# partition five times the median and above 256 MB is split by the skew-join rule, which
# covers the busiest register and the dominant products.  The broadcast threshold admits
# the product list and register tables (tens of MB) and nothing that grows with the lines.
LARGE_INPUT_CONF = {
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set on the context).

    On a cluster the folder must be set by the deployment: it has to be visible to every
    executor and survive executor loss.  Only a local-mode session without one gets a fresh
    folder of its own, which is then registered as the context's checkpoint folder.
    """
    try:
        sc = spark.sparkContext
    except Exception:
        # A remote (Spark Connect) session has no context; the setting lives in its conf.
        conf = spark.conf.get("spark.checkpoint.dir", None)
        if not conf:
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job") from None
        return conf.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    conf = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillshare-"))
    return sc.getCheckpointDir().rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A fresh folder under the shared checkpoint folder, unique to this call."""
    return "/".join([checkpoint_root(spark), "work", *parts, uuid.uuid4().hex])


def checkpointed(df: DataFrame) -> DataFrame:
    """The rows written to the shared checkpoint folder, so later steps never recompute them."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()
