"""Staging: type both raw trip feeds into one common layout.

A feed can be given either as raw rows (columns named as the feed spells
them) or as bronze rows (the whole raw record packed in a variant ``v`` plus
lineage). Both go through the same key map, so the typed layout is defined
once. Extraction is per column, so Catalyst prunes every raw field a plan does
not use, and for bronze the variant is shredded in the scan.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.functions.expressions import round_to_long
from farebox.session import bounded_broadcast

# Raw keys of each feed for the two trip times, in fallback order: yellow files
# in the older export format fill only the unprefixed names.
TIME_KEYS = {
    "yellow": {"pickup": ["tpep_pickup_datetime", "pickup_datetime"],
               "dropoff": ["tpep_dropoff_datetime", "dropoff_datetime"]},
    "green": {"pickup": ["lpep_pickup_datetime"],
              "dropoff": ["lpep_dropoff_datetime"]},
}

# (raw key, staged column, staged type); integer columns are rounded half away from zero.
NUMERIC_KEYS = [
    ("passenger_count", "passenger_count", "long"),
    ("trip_distance", "trip_distance", "double"),
    ("RatecodeID", "rate_code_id", "long"),
    ("PULocationID", "pu_location_id", "long"),
    ("DOLocationID", "do_location_id", "long"),
    ("payment_type", "payment_type_id", "long"),
    ("fare_amount", "fare_amount", "double"),
    ("tip_amount", "tip_amount", "double"),
    ("total_amount", "total_amount", "double"),
]

LINEAGE_COLUMNS = ["run_id", "ingest_ts", "src_year", "src_month", "src_file"]

STAGED_COLUMNS = (["pickup_datetime", "dropoff_datetime"] + [c for _, c, _ in NUMERIC_KEYS]
                  + ["service_type"] + LINEAGE_COLUMNS)

Getter = Callable[[str, str], Column]


def typed_trip_columns(get: Getter, service: str) -> list[Column]:
    """The eleven typed trip columns and the service tag, read through ``get(key, type)``."""
    keys = TIME_KEYS[service]
    cols = [
        F.coalesce(*[get(k, "timestamp_ntz") for k in keys["pickup"]]).alias("pickup_datetime"),
        F.coalesce(*[get(k, "timestamp_ntz") for k in keys["dropoff"]]).alias("dropoff_datetime"),
    ]
    for raw_key, name, kind in NUMERIC_KEYS:
        value = get(raw_key, "double")
        cols.append((round_to_long(value) if kind == "long" else value.cast("double")).alias(name))
    cols.append(F.lit(service).alias("service_type"))
    return cols


def raw_getter(raw: DataFrame) -> Getter:
    """Read a raw column by exact name; a key the feed lacks reads as null."""
    present = set(raw.columns)

    def get(key: str, kind: str) -> Column:
        if key not in present:
            return F.lit(None).cast(kind)
        return F.col(key).cast(kind)
    return get


# Unit of all-digit trip times in packed records (epoch offsets).
EPOCH_TIME_UNIT = "MICROSECOND"


def packed_time(key: str, unit: str = EPOCH_TIME_UNIT) -> Column:
    """A trip time of an unpacked record: a timestamp, timestamp text, or an epoch offset.

    All-digit values are offsets from 1970-01-01 00:00:00 in ``unit``; other
    values go through the timestamp cast. A present value that is neither
    fails the query, so a bad record aborts its load instead of turning null.
    """
    text, time = F.col(f"_texts.{key}"), F.col(f"_times.{key}")
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    value = F.when(text.rlike("^-?[0-9]+$"), F.timestamp_add(unit, text.cast("long"), epoch)).otherwise(time)
    unreadable = F.raise_error(F.concat(F.lit(f"unreadable time at $.{key}: "), text)).cast("timestamp_ntz")
    return F.coalesce(value, F.when(text.isNotNull(), unreadable))


def unpacked(bronze: DataFrame, service: str) -> DataFrame:
    """Bronze rows with the keys that staging needs as structs ``_numbers``, ``_texts`` and ``_times`` instead of the record.

    A record is walked once per struct, not once per key. Keys are case-sensitive; one that the record lacks, or spells with
    another case, reads as null. Numbers are read strictly: a non-numeric value fails the query.
    """
    def fields(keys: list[str], kind: str) -> str:
        return f"struct<{','.join(f'{key}:{kind}' for key in keys)}>"

    times = [key for keys in TIME_KEYS[service].values() for key in keys]
    return bronze.select(F.variant_get("v", "$", fields([key for key, _, _ in NUMERIC_KEYS], "double")).alias("_numbers"),
                         F.try_variant_get("v", "$", fields(times, "string")).alias("_texts"),
                         F.try_variant_get("v", "$", fields(times, "timestamp_ntz")).alias("_times"), *LINEAGE_COLUMNS)


def unpacked_getter(key: str, kind: str) -> Column:
    return packed_time(key) if kind == "timestamp_ntz" else F.col(f"_numbers.{key}")


def file_lineage(files: DataFrame) -> DataFrame:
    """The listing columns staging needs, keyed by file path, broadcast after a size check."""
    return bounded_broadcast(files.select(
        F.col("file_path").alias("_file"),
        F.col("year").cast("long").alias("src_year"),
        F.col("month").cast("long").alias("src_month"),
        F.col("modified_at").cast("timestamp_ntz").alias("ingest_ts"),
    ))


def stage_raw(raw: DataFrame, service: str, files: DataFrame, extra: tuple[tuple[str, str], ...] = (),
              lineage: DataFrame | None = None) -> DataFrame:
    """Stage raw rows of one feed, lineage taken from the landing listing.

    ``files`` is the listing (``file_path``, ``year``, ``month``,
    ``modified_at``); src_year and src_month come from it, and the file's
    ``modified_at`` stands in for the load time. Rows are matched by
    ``src_file``; the listing is broadcast only after its size is checked.
    ``extra`` carries further raw columns as ``(raw key, output name)`` after
    the staged layout, null where the feed lacks them. ``lineage`` is a
    prepared ``file_lineage(files)``, for callers staging many batches.
    """
    listing = lineage if lineage is not None else file_lineage(files)
    get = raw_getter(raw)
    extras = [get(key, raw.schema[key].dataType.simpleString() if key in raw.columns else "string").alias(name)
              for key, name in extra]
    typed = raw.select(*typed_trip_columns(get, service), F.col("src_file"), *extras)
    joined = typed.join(listing, typed["src_file"] == listing["_file"], "left")
    return joined.select(*[F.lit(None).cast("string").alias("run_id") if c == "run_id" else F.col(c)
                           for c in STAGED_COLUMNS], *[name for _, name in extra])


def stage_bronze(bronze: DataFrame, service: str) -> DataFrame:
    """Stage bronze rows of one feed; lineage columns are carried from bronze.

    Each record is typed once, by a generator: Spark copies plain expressions into every filter on the staged columns, and
    would work out a trip time again for each mention.
    """
    typed = F.inline(F.array(F.struct(*typed_trip_columns(unpacked_getter, service))))
    lineage = [F.col("run_id").cast("string"), F.col("ingest_ts").cast("timestamp_ntz"),
               F.col("src_year").cast("long").alias("src_year"), F.col("src_month").cast("long").alias("src_month"),
               F.col("src_file")]
    return unpacked(bronze, service).select(typed, *lineage).select(*STAGED_COLUMNS)


def stage_trips(yellow_raw: DataFrame, green_raw: DataFrame, files: DataFrame) -> DataFrame:
    """Both feeds in the common staged layout, one row per raw record (repeats kept)."""
    return stage_raw(yellow_raw, "yellow", files).unionByName(stage_raw(green_raw, "green", files))


# Cross-check SQL (DuckDB dialect) for the staged rows, as a WITH-clause
# fragment over the raw tables; tests compare the Spark plan with it.
STAGED_TRIPS_SQL_CTE = """
files AS (
  SELECT file_path, CAST(year AS BIGINT) AS src_year, CAST(month AS BIGINT) AS src_month,
         CAST(modified_at AS TIMESTAMP) AS ingest_ts
  FROM landed_files
),
staged AS (
  SELECT coalesce(t.tpep_pickup_datetime, t.pickup_datetime) AS pickup_datetime,
         coalesce(t.tpep_dropoff_datetime, t.dropoff_datetime) AS dropoff_datetime,
         CAST(round(t.passenger_count) AS BIGINT) AS passenger_count,
         CAST(t.trip_distance AS DOUBLE) AS trip_distance,
         CAST(round(t.RatecodeID) AS BIGINT) AS rate_code_id,
         CAST(round(t.PULocationID) AS BIGINT) AS pu_location_id,
         CAST(round(t.DOLocationID) AS BIGINT) AS do_location_id,
         CAST(round(t.payment_type) AS BIGINT) AS payment_type_id,
         CAST(t.fare_amount AS DOUBLE) AS fare_amount,
         CAST(t.tip_amount AS DOUBLE) AS tip_amount,
         CAST(t.total_amount AS DOUBLE) AS total_amount,
         'yellow' AS service_type,
         CAST(NULL AS VARCHAR) AS run_id, f.ingest_ts, f.src_year, f.src_month, t.src_file
  FROM yellow_trips t LEFT JOIN files f ON t.src_file = f.file_path
  UNION ALL
  SELECT t.lpep_pickup_datetime, t.lpep_dropoff_datetime,
         CAST(round(t.passenger_count) AS BIGINT), CAST(t.trip_distance AS DOUBLE),
         CAST(round(t.RatecodeID) AS BIGINT), CAST(round(t.PULocationID) AS BIGINT),
         CAST(round(t.DOLocationID) AS BIGINT), CAST(round(t.payment_type) AS BIGINT),
         CAST(t.fare_amount AS DOUBLE), CAST(t.tip_amount AS DOUBLE), CAST(t.total_amount AS DOUBLE),
         'green', CAST(NULL AS VARCHAR), f.ingest_ts, f.src_year, f.src_month, t.src_file
  FROM green_trips t LEFT JOIN files f ON t.src_file = f.file_path
)"""

STAGED_TRIPS_SQL = "WITH " + STAGED_TRIPS_SQL_CTE + "\nSELECT * FROM staged"
