"""Session helpers: the settings every job relies on and the checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings the jobs assume.  UTC keeps day boundaries and wiki timestamps
# stable; AQE re-plans joins from runtime sizes (broadcasting only sides that
# turn out small) and splits skewed shuffle partitions, which matters because
# one site and one page can hold a large share of all rows.
#
# Partition sizes: file splits and post-shuffle partitions of about 256 MB
# keep a task's rows within executor memory for the wide article rows (HTML
# plus payload) while keeping task counts manageable at tens of terabytes.
# Set spark.sql.shuffle.partitions high (for example a few times the total
# core count); adaptive execution coalesces the partitions that come out
# small.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.ansi.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs assume to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows.

    The rows are counted first, so a broadcast is only ever chosen for a side
    of measured size.  A larger side is returned unmarked and joined by
    shuffle, where adaptive execution can still split a skewed key.
    """
    if df.count() <= max_rows:
        return F.broadcast(df)
    return df


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the cluster.

    The folder comes from ``spark.checkpoint.dir`` (or one already set on the
    SparkContext).  Jobs that cut lineage with ``checkpoint()`` need it; it must
    be storage every executor can reach, so there is no local fallback.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if not conf_dir:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage before "
            "running jobs that checkpoint"
        )
    sc.setCheckpointDir(conf_dir)
    return sc.getCheckpointDir() or conf_dir
