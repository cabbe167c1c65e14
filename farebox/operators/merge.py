"""Merging rows into stored tables by key.

Stored trip tables are Parquet folders partitioned by (service_type,
pickup_month). The trip key contains the service and the pickup time, so a
key can only ever live in one partition: a merge reads and rewrites just the
partitions its batch touches, with dynamic partition overwrite, and leaves
every other partition's files alone. Spark's commit protocol publishes the
rewritten partitions only when the whole job succeeds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.session import bounded_broadcast, stored, write_partitioned


def upsert(target: DataFrame | None, source: DataFrame, key: str) -> DataFrame:
    """Target rows whose key is not in the source, plus every source row.

    A matched key takes all of the source's values; target-only rows stay as
    they are. Duplicate source keys are rejected by the caller's dedup.
    """
    if target is None:
        return source
    keys = source.select(key)
    return target.join(keys, key, "left_anti").unionByName(source)


def upsert_covering(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """``upsert`` for a source expected to hold nearly every stored key (a re-merge of everything).

    The stored keys missing from the source are found with a key-only anti
    join (a narrow shuffle); when there are few of them, the stored rows to
    keep are picked with a broadcast semi join, so whole stored rows are never
    shuffled. With many such keys it falls back to the plain anti join.
    """
    orphans = stored(target.select(key).join(source.select(key), key, "left_anti"), "orphans")
    if orphans.count() == 0:
        return source
    kept_keys = bounded_broadcast(orphans)
    return target.join(kept_keys, key, "left_semi").unionByName(source)


def upsert_if_newer(target: DataFrame | None, source: DataFrame, key: str,
                    order: Sequence[str]) -> DataFrame:
    """Like ``upsert``, but a source row replaces a stored row only if it sorts first.

    Stored and incoming rows are ranked together by ``order`` (descending,
    nulls last) within each key, in one shuffle, so replaying or reordering
    batches cannot bring back an older version.
    """
    from farebox.operators.dedup import dedup_latest
    rows = source if target is None else target.unionByName(source)
    return dedup_latest(rows, key, order)


def upsert_dealt(target: DataFrame, source: DataFrame, key: str, partition_cols: Sequence[str], deal_by: Column,
                 order: Sequence[str] | None = None) -> DataFrame:
    """``upsert``, or with ``order`` ``upsert_if_newer``, in one shuffle that also leaves few partitions in each task.

    The partition columns and ``deal_by`` follow from the key, so all rows of a key meet. Keys aren't null.
    """
    rows = target.withColumn("_incoming", F.lit(0)).unionByName(source.withColumn("_incoming", F.lit(1)))
    within = [*partition_cols, "_dealt"]
    rows = rows.withColumn("_dealt", deal_by).repartition(*within)
    from farebox.operators.dedup import dedup_latest
    return dedup_latest(rows, key, order or ["_incoming"], within).drop("_dealt", "_incoming")


def sync_columns(target: DataFrame, source_schema) -> DataFrame:
    """Target rows in the source layout: new columns null, dropped ones gone, types followed."""
    have = set(target.columns)
    return target.select(*[
        (F.col(f.name).cast(f.dataType) if f.name in have else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in source_schema.fields])


def balanced(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Ask AQE to rebalance rows by the table's partition columns before a partitioned write.

    Each task then writes few partition folders (few, larger files), while AQE
    still splits a partition that is too large (a hot month) across several
    tasks and coalesces small ones, so no single task receives a whole month.
    """
    return df.hint("rebalance", *partition_cols) if partition_cols else df


def read_if_exists(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame | None:
    try:
        return spark.read.format(fmt).load(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
            return None
        raise


def _partition_filter(df: DataFrame, partition_cols: Sequence[str], touched: list[tuple]) -> DataFrame:
    cond = None
    for values in touched:
        term = None
        for c, v in zip(partition_cols, values):
            t = F.col(c).isNull() if v is None else (F.col(c) == F.lit(v))
            term = t if term is None else term & t
        cond = term if cond is None else cond | term
    return df.filter(cond if cond is not None else F.lit(False))


def merge_into_table(path: str, source: DataFrame, key: str, partition_cols: Sequence[str],
                     order: Sequence[str] | None = None, covering: bool = False,
                     materialize_source: bool = True, dealt: bool = False, deal_by: Column | None = None) -> dict:
    """Merge ``source`` into the Parquet table at ``path`` by ``key``; create it if absent.

    Same layout: only the partitions the source touches are read and replaced.
    Changed layout (columns added, dropped or retyped): the stored rows are
    brought to the source layout and the whole table is rewritten from a
    checkpointed copy. ``order`` switches to newest-version-wins; ``covering``
    marks a source that re-merges (nearly) every stored key.
    ``materialize_source`` checkpoints the source once before it is used twice;
    turn it off when the source is a cheap scan (no shuffle) that is better
    recomputed than written out again. ``dealt`` tells that each task of the source
    holds few partitions already, so that it is written without a shuffle.
    ``deal_by`` is a value that follows from the key and is finer than a partition (such as the
    pickup day): rows are dealt by it once, for the merge and the write.
    Returns a summary with the mode used and the touched partitions.
    """
    spark = source.sparkSession
    spread = (lambda df: df) if dealt else (lambda df: balanced(df, partition_cols))
    data_cols = [c for c in source.columns if c not in partition_cols]
    target = read_if_exists(spark, path)
    if target is not None and materialize_source:
        # The batch is used twice (touched partitions, then the merge itself):
        # materialise it once so its plan runs once and stays fixed.
        source = stored(source, "batch")
    if target is None:
        write_partitioned(spread(source), path, partition_cols, "static")
        return {"mode": "create"}
    same_layout = ([(f.name, f.dataType) for f in target.select(*data_cols, *partition_cols).schema.fields]
                   == [(f.name, f.dataType) for f in source.select(*data_cols, *partition_cols).schema.fields]
                   if set(target.columns) == set(source.columns) else False)
    if deal_by is not None and not covering:
        spread = lambda df: df

        def merge(t: DataFrame) -> DataFrame:
            return upsert_dealt(t, source, key, [*partition_cols], deal_by, order)
    elif order:
        def merge(t: DataFrame) -> DataFrame:
            return upsert_if_newer(t, source, key, order)
    elif covering:
        def merge(t: DataFrame) -> DataFrame:
            return upsert_covering(t, source, key)
    else:
        def merge(t: DataFrame) -> DataFrame:
            return upsert(t, source, key)
    if not same_layout:
        synced = sync_columns(target, source.schema)
        merged = stored(merge(synced).select(*source.columns), "merged")
        write_partitioned(spread(merged), path, partition_cols, "static")
        return {"mode": "rewrite"}
    touched = [tuple(r) for r in source.select(*partition_cols).distinct().collect()]
    present = _partition_filter(target.select(*source.columns), partition_cols, touched)
    merged = merge(present).select(*source.columns)
    write_partitioned(spread(merged), path, partition_cols, "dynamic")
    return {"mode": "partitions", "touched": len(touched)}


def replace_rows(path: str, outdated: DataFrame, rows: DataFrame, key: str, partition_cols: Sequence[str]) -> None:
    """Take the stored rows of some keys out of the table at ``path`` and put ``rows`` in.

    ``outdated`` holds these keys with their partition columns, and ``rows`` belong to the same partitions. Only these are
    read and rewritten. A partition that is left without rows keeps an empty file, since an overwrite only replaces what it writes.
    """
    target = read_if_exists(outdated.sparkSession, path)
    touched = {tuple(r) for r in outdated.select(*partition_cols).distinct().collect()}
    present = _partition_filter(target, partition_cols, sorted(touched))
    kept = present.join(outdated.select(key), key, "left_anti").select(*target.columns).unionByName(rows.select(*target.columns))
    emptied = touched - {tuple(r) for r in kept.select(*partition_cols).distinct().collect()}
    write_partitioned(balanced(kept, partition_cols), path, partition_cols, "dynamic")
    for values in emptied:
        folder = "/".join([path, *(f"{c}={v}" for c, v in zip(partition_cols, values, strict=True))])
        empty = outdated.sparkSession.createDataFrame([], target.drop(*partition_cols).schema)
        empty.write.mode("overwrite").parquet(folder)
