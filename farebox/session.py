"""Session-level helpers: the shared work folder and bounded broadcasts."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest row count a side may have to be broadcast. Lookups (zones, file
# listings, service-months) stay far below it; anything larger is joined by
# a shuffle and left to the planner.
BROADCAST_ROW_LIMIT = 2_000_000

# Partition folders that a task writes to at once.
OPEN_FILES = 16


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Stores written by jobs that were not given an explicit root, and lineage
    cuts, go under it. It must be a shared file system on a cluster, so it is
    read from the session rather than invented here.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for job output")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def fresh_root(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/farebox-{label}-{uuid.uuid4().hex[:12]}"


def bounded_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only after counting that it is small enough.

    The count is one cheap job over a lookup-sized input; above the limit the
    frame is returned unmarked, so the planner falls back to a shuffle join
    (or AQE converts it at run time when its real size allows).
    """
    n = df.count()
    return F.broadcast(df) if n <= limit else df


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and drop its lineage.

    Used before a job overwrites a table that the frame was read from, and in
    long iterations; the data then survives the loss of any executor.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once as Parquet and read back.

    Later steps then neither repeat its work nor lose it with an executor, and Spark plans them by its real size. For
    tables as large as the trips this takes a fraction of the disk of ``cut_lineage``, which keeps rows as they are in memory.
    """
    path = fresh_root(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_partitioned(df: DataFrame, path: str, columns: Sequence[str], overwrite: str | None = None) -> None:
    """Write ``df`` as Parquet in one folder per value of ``columns``, without sorting it by them first.

    ``overwrite`` is ``static`` (replace the table) or ``dynamic`` (replace the folders that get rows); without it rows are appended.
    Each task keeps a file open per folder, so its memory doesn't grow with its rows. Only what belongs to more than
    ``OPEN_FILES`` folders is sorted.
    """
    conf, setting = df.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(setting, None)
    conf.set(setting, OPEN_FILES)
    try:
        writer = df.write.mode("overwrite" if overwrite else "append").option("compression", "zstd")
        (writer.option("partitionOverwriteMode", overwrite) if overwrite else writer).partitionBy(*columns).parquet(path)
    finally:
        if before is None:
            conf.unset(setting)
        else:
            conf.set(setting, before)


def recommended_conf(input_bytes: int, cores: int, target_partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Session settings sized for an input of ``input_bytes`` on ``cores`` task slots.

    Shuffle partitions are sized so each holds about ``target_partition_bytes``
    of input (at least two waves of tasks), and AQE may coalesce small ones and
    split skewed ones at run time.
    """
    partitions = max(2 * cores, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes // 2),
    }


def spread_small_input(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the cluster when its scan yields fewer partitions than task slots.

    A few large files with one row group each are read by a few tasks only;
    per-row work after the scan (hashing, the map side of a shuffle) would then
    leave most cores idle. Inputs that already have enough partitions, as any
    large table does, are returned unchanged, so no shuffle is added at scale.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df
