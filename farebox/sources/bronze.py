"""Bronze: whole raw records with lineage, appended per load run.

A load run covers one service-month. Each raw row becomes one bronze row
holding the entire record as a variant ``v`` (any feed schema fits, so months
with renamed, retyped or added columns land in one table) plus six lineage
columns. Bronze is partitioned by ``src_year``, ``src_month`` and ``run_id``,
so one run is one set of new partition folders: an append never touches
earlier runs, and Spark's commit protocol publishes a run's files only when
its whole job succeeds. Load records are appended only after that.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.session import bounded_broadcast, cut_lineage, stored, write_partitioned
from farebox.sources.tables import SERVICES

BRONZE_COLUMNS = ["v", "src_file", "ingest_ts", "src_service", "src_year", "src_month", "run_id"]
BRONZE_PARTITIONS = ["src_year", "src_month", "run_id"]

LOAD_RUNS_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("file_path", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("modified_at", T.TimestampNTZType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
    T.StructField("status", T.StringType()),
])


class LoadCheckFailure(RuntimeError):
    """A load yielded no rows where at least one is required."""


def pack_variant(raw: DataFrame, keep: tuple[str, ...] = ("src_file",)) -> DataFrame:
    """Every raw column except ``keep`` packed into one variant ``v``; ``keep`` columns stay."""
    record = [c for c in raw.columns if c not in keep]
    return raw.select(F.to_variant_object(F.struct(*[F.col(f"`{c}`") for c in record])).alias("v"),
                      *[F.col(c) for c in keep])


PACKED_COLUMNS = ["v", "src_file"]


def candidate_files(files: DataFrame) -> DataFrame:
    """Listing rows of trip services, with the service trimmed and lower-cased; others dropped."""
    norm = F.lower(F.trim(F.col("service")))
    return files.withColumn("service", norm).filter(norm.isin(*SERVICES))


def files_to_load(files: DataFrame, runs: DataFrame | None) -> DataFrame:
    """Candidate files a load must read, with the reason: new, failed or changed.

    A file is done when the log has an ``ok`` row with the same path, size and
    modification time; done files give no row. Loads that were withdrawn for reloading don't count.
    """
    cands = candidate_files(files).select("file_path", "service", "year", "month", "size_bytes", "modified_at")
    if runs is None:
        return cands.select("file_path", "service", "year", "month", F.lit("new").alias("reason"))
    released = runs.filter("status = 'released'").select("run_id", "file_path")
    log = runs.join(released, ["run_id", "file_path"], "left_anti").select(F.col("file_path").alias("_path"), F.col("size_bytes").alias("_size"),
                      F.col("modified_at").alias("_mod"), "status")
    j = cands.join(bounded_broadcast(log), cands["file_path"] == log["_path"], "left")
    ok = F.col("status") == "ok"
    same = ok & (F.col("_size") == F.col("size_bytes")) & (F.col("_mod") == F.col("modified_at"))
    per_file = j.groupBy("file_path", "service", "year", "month").agg(
        F.count("_path").alias("log_rows"),
        F.count_if(ok).alias("ok_rows"),
        F.count_if(same).alias("same_rows"))
    reason = (F.when(F.col("log_rows") == 0, "new").when(F.col("ok_rows") == 0, "failed").otherwise("changed"))
    return (per_file.filter(F.col("same_rows") == 0)
            .select("file_path", "service", "year", "month", reason.alias("reason")))


def run_ids(to_load: DataFrame, token: str) -> DataFrame:
    """One run id per service-month of ``to_load``: ``run_`` + 12 lower-case hex digits."""
    months = to_load.select("service", "year", "month").distinct()
    rid = F.concat(F.lit("run_"), F.substring(F.md5(F.concat_ws(
        "|", F.lit(token), F.col("service"), F.col("year").cast("string"), F.col("month").cast("string"))), 1, 12))
    return months.withColumn("run_id", rid)


def bronze_rows(raw: DataFrame, service: str, load: DataFrame) -> DataFrame:
    """Bronze rows of one service for the files in ``load``.

    ``load`` lists file_path, year, month, modified_at and run_id. The landed
    file's modification time is stamped as ``ingest_ts``: it is the moment the
    file became loadable, so reruns and backfills stamp the same value and
    build the same silver table. ``raw`` has the feed's columns and ``src_file``,
    or records that are packed already (``v, src_file``).
    """
    listing = bounded_broadcast(load.filter(F.col("service") == service).select(
        F.col("file_path").alias("_file"), F.col("year").cast("long").alias("src_year"),
        F.col("month").cast("long").alias("src_month"),
        F.col("modified_at").cast("timestamp_ntz").alias("ingest_ts"), "run_id"))
    packed = raw if raw.columns == PACKED_COLUMNS else pack_variant(raw)
    j = packed.join(listing, packed["src_file"] == listing["_file"], "inner")
    return j.select("v", "src_file", "ingest_ts", F.lit(service).alias("src_service"),
                    "src_year", "src_month", "run_id")


def load_bronze(spark: SparkSession, raw_by_service: dict[str, DataFrame], files: DataFrame,
                runs: DataFrame | None, bronze_path, runs_path: str,
                loaded_at: dt.datetime | None = None, token: str | None = None,
                fail_after_append: bool = False, raise_on_empty: bool = True) -> DataFrame:
    """Append every file that is not already loaded unchanged; return per-file rows appended.

    ``bronze_path(service)`` names each service's bronze folder. The load log
    at ``runs_path`` is appended with one ``ok`` row per file only after the
    bronze append succeeded; a service-month whose files hold no rows gets
    ``failed`` rows and raises ``LoadCheckFailure`` after the others are
    recorded (with ``raise_on_empty`` off, they are only recorded as failed).
    ``fail_after_append`` stops right after the bronze append, as a crash
    before the log is written would.
    """
    token = token or uuid.uuid4().hex
    loaded_at = loaded_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    todo = files_to_load(files, runs)
    listing = candidate_files(files).select("file_path", "size_bytes", "modified_at")
    load = todo.join(run_ids(todo, token), ["service", "year", "month"]).join(listing, "file_path")
    # Materialised once in the shared folder, so the run ids and the file set
    # stay fixed for the rest of the load even if executors are lost.
    load = stored(load.select("file_path", "service", "year", "month", "size_bytes", "modified_at", "run_id"), "load")
    new_runs: dict[str, list[str]] = {}  # one run for each service-month
    for service, run_id in sorted(load.select("service", "run_id").distinct().collect()):
        new_runs.setdefault(service, []).append(run_id)
    for service in new_runs:
        # Whole records are the largest rows there are, so they are written where they were read. Compaction merges small files.
        write_partitioned(bronze_rows(raw_by_service[service], service, load), bronze_path(service), BRONZE_PARTITIONS)
    if fail_after_append:
        raise RuntimeError("load stopped after the bronze append, before its load records were written")
    per_file = load.withColumn("rows_appended", F.lit(0).cast("long"))
    if new_runs:
        counts = None
        for service, own in new_runs.items():
            # The run is a partition column, so no other run's files are read.
            part = (spark.read.parquet(bronze_path(service)).filter(F.col("run_id").isin(own))
                    .groupBy("src_file").agg(F.count(F.lit(1)).alias("_rows")))
            counts = part if counts is None else counts.unionByName(part)
        per_file = (load.join(counts, load["file_path"] == counts["src_file"], "left")
                    .withColumn("rows_appended", F.coalesce(F.col("_rows"), F.lit(0)).cast("long")))
    month_total = F.sum("rows_appended").over(Window.partitionBy("run_id"))
    per_file = stored(per_file.withColumn("_month_rows", month_total).select(
        "file_path", "service", F.col("year").cast("long").alias("year"),
        F.col("month").cast("long").alias("month"), "run_id", "size_bytes", "modified_at",
        "rows_appended", "_month_rows"), "loaded")
    log = per_file.select("run_id", "file_path", "size_bytes", F.col("modified_at").cast("timestamp_ntz"),
                          F.lit(loaded_at).cast("timestamp_ntz").alias("loaded_at"),
                          F.when(F.col("_month_rows") > 0, "ok").otherwise("failed").alias("status"))
    log.write.mode("append").parquet(runs_path)
    empty = [tuple(r) for r in per_file.filter("_month_rows = 0")
             .select("service", "year", "month").distinct().collect()]
    if empty and raise_on_empty:
        raise LoadCheckFailure(f"service-months whose files hold no rows: {sorted(empty)}")
    return per_file.select("file_path", "service", "year", "month", "rows_appended")


def loads_in_force(log: DataFrame) -> DataFrame:
    """``run_id, src_file, loaded_at`` of every load that is recorded as ``ok`` and wasn't withdrawn."""
    return (log.groupBy("run_id", F.col("file_path").alias("src_file"))
            .agg(F.max(F.when(F.col("status") == "ok", F.col("loaded_at"))).alias("loaded_at"),
                 F.count_if(F.col("status").isin("withdrawn", "released")).alias("_withdrawn"))
            .filter(F.col("loaded_at").isNotNull() & (F.col("_withdrawn") == 0)).drop("_withdrawn"))


def committed_rows(bronze: DataFrame, log: DataFrame | None) -> DataFrame:
    """Bronze rows of loads that the load log records as ``ok`` and that weren't withdrawn.

    A run whose append finished but whose log rows were never written (a crash
    in between) is not committed: its rows stay invisible to silver and to the
    coverage counts, and the rerun loads its files again.
    """
    if log is None:
        return bronze.limit(0)
    loads = bounded_broadcast(loads_in_force(log).select("run_id", "src_file"))
    return bronze.join(loads, ["run_id", "src_file"], "left_semi").select(*bronze.columns)


def withdraw_files(log: DataFrame, chosen: Column, runs_path: str, withdrawn_at: dt.datetime | None = None, reload: bool = False) -> int:
    """Take files out of bronze by recording their loads as withdrawn; returns how many loads that were.

    ``chosen`` is a condition on the log's columns. The records become invisible at once and go away with the next
    compaction. A withdrawn file is loaded again only after it has changed in the landing area, or with ``reload`` by the next
    load that lists it.
    """
    at = withdrawn_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    current = loads_in_force(log).select("run_id", F.col("src_file").alias("file_path"))
    out = cut_lineage(log.filter((F.col("status") == "ok") & chosen).join(current, ["run_id", "file_path"], "left_semi")
                      .dropDuplicates(["run_id", "file_path"])
                      .select("run_id", "file_path", "size_bytes", "modified_at", F.lit(at).cast("timestamp_ntz").alias("loaded_at"),
                              F.lit("released" if reload else "withdrawn").alias("status")))
    out.write.mode("append").parquet(runs_path)
    return out.count()


# Cross-check SQL (DuckDB dialect) for deciding which landed files to load.
FILES_TO_LOAD_SQL = """
WITH c AS (SELECT file_path, lower(trim(service)) AS service, year, month, size_bytes, modified_at
           FROM landed_files WHERE lower(trim(service)) IN ('yellow', 'green')),
j AS (SELECT c.file_path, c.service, c.year, c.month, count(r.file_path) AS log_rows,
             count(*) FILTER (WHERE r.status = 'ok') AS ok_rows,
             count(*) FILTER (WHERE r.status = 'ok' AND r.size_bytes = c.size_bytes
                                    AND r.modified_at = c.modified_at) AS same_rows
      FROM c LEFT JOIN load_runs r ON c.file_path = r.file_path GROUP BY 1, 2, 3, 4)
SELECT file_path, service, year, month,
       CASE WHEN log_rows = 0 THEN 'new' WHEN ok_rows = 0 THEN 'failed' ELSE 'changed' END AS reason
FROM j WHERE same_rows = 0 ORDER BY file_path"""
