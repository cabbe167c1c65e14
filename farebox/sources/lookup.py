"""The zone lookup: cleaning, validation and whole replacement of the stored copy."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Raw lookup file layout, in file order.
LOOKUP_FILE_SCHEMA = T.StructType([
    T.StructField("LocationID", T.LongType()),
    T.StructField("Borough", T.StringType()),
    T.StructField("Zone", T.StringType()),
    T.StructField("service_zone", T.StringType()),
])

# Texts that stand for a missing value in the lookup file.
NULL_TOKENS = ("NULL", "")

LOOKUP_COLUMNS = ["location_id", "borough", "zone_name", "service_zone"]


def _nullify(col: str) -> F.Column:
    c = F.col(col)
    return F.when(c.isin(*NULL_TOKENS), F.lit(None).cast("string")).otherwise(c)


def clean_lookup(raw: DataFrame) -> DataFrame:
    """Typed lookup rows: one per file row, null tokens turned into nulls, text kept byte for byte."""
    return raw.select(
        F.col("LocationID").cast("long").alias("location_id"),
        _nullify("Borough").alias("borough"),
        _nullify("Zone").alias("zone_name"),
        _nullify("service_zone").alias("service_zone"),
    )


class LookupRefused(ValueError):
    """A lookup file that wasn't stored; the lookup stored before it stays."""


def read_lookup_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a lookup CSV strictly: another header, or a record with too few or too many fields, fails the read.

    Quoted fields may hold commas, doubled quotes and line breaks; text is kept byte for byte. A location id that isn't
    an integer reads as null, which the reload refuses.
    """
    text_schema = T.StructType([T.StructField(f.name, T.StringType()) for f in LOOKUP_FILE_SCHEMA])
    raw = (spark.read.schema(text_schema)
           .option("header", True).option("enforceSchema", False).option("mode", "FAILFAST")
           .option("multiLine", True).option("quote", '"').option("escape", '"')
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
           .csv(path))
    return raw.select(F.expr("try_cast(LocationID AS BIGINT)").alias("LocationID"), "Borough", "Zone", "service_zone")


def load_lookup_csv(spark: SparkSession, path: str, store_path: str) -> DataFrame:
    """Replace the stored lookup by a CSV file, whole or not at all: any fault in it raises ``LookupRefused``."""
    try:
        return reload_lookup(read_lookup_csv(spark, path), store_path)
    except (PySparkException, Py4JJavaError) as e:  # the latter is what a failed write raises
        raise LookupRefused(f"zone lookup {path} can't be read; stored lookup kept: {str(e).splitlines()[0]}") from e


def lookup_problems(raw: DataFrame) -> DataFrame:
    """One row counting the rows that would make a load invalid."""
    return raw.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("LocationID").isNull()).alias("missing_ids"),
    )


def reload_lookup(raw: DataFrame, store_path: str) -> DataFrame:
    """Validate the lookup file and replace the stored lookup with it, whole.

    The cleaned rows are written to a side folder first and validated there;
    only a valid load (at least one row, every id present) replaces the store,
    so a bad file leaves the previous lookup untouched.
    """
    spark = raw.sparkSession
    staging = store_path.rstrip("/") + "._incoming"
    raw.write.mode("overwrite").parquet(staging)
    staged = spark.read.parquet(staging)
    check = lookup_problems(staged).first()
    if check["rows"] < 1:
        raise LookupRefused("zone lookup load yielded no rows; stored lookup kept")
    if check["missing_ids"] > 0:
        raise LookupRefused(f"zone lookup has {check['missing_ids']} rows without an integer LocationID; stored lookup kept")
    clean_lookup(staged).write.mode("overwrite").parquet(store_path)
    return spark.read.parquet(store_path)


def unique_lookup(lookup: DataFrame) -> DataFrame:
    """At most one lookup row per location id, so enrichment can never fan out.

    On a repeated id the row with the smallest (zone_name, borough) wins, nulls
    last; repeated ids are reported by the duplicate-id check.
    """
    w_order = F.struct(
        F.col("zone_name").isNull(), F.col("zone_name"), F.col("borough").isNull(), F.col("borough"))
    return (lookup.filter(F.col("location_id").isNotNull())
            .groupBy("location_id")
            .agg(F.min_by(F.struct("borough", "zone_name"), w_order).alias("z"))
            .select("location_id", "z.borough", "z.zone_name"))


# Cross-check SQL (DuckDB dialect): the cleaned lookup of a raw lookup table,
# and one row per id as used for enrichment. ``{table}`` names the raw table.
LOOKUP_SQL_CTE = """
lookup AS (
  SELECT CAST(LocationID AS BIGINT) AS location_id,
         CASE WHEN Borough IN ('NULL', '') THEN NULL ELSE Borough END AS borough,
         CASE WHEN Zone IN ('NULL', '') THEN NULL ELSE Zone END AS zone_name,
         CASE WHEN service_zone IN ('NULL', '') THEN NULL ELSE service_zone END AS service_zone
  FROM {table}
),
zones AS (
  SELECT location_id, borough, zone_name FROM (
    SELECT *, row_number() OVER (PARTITION BY location_id
                                 ORDER BY zone_name ASC NULLS LAST, borough ASC NULLS LAST) AS rn
    FROM lookup WHERE location_id IS NOT NULL) WHERE rn = 1
)"""

RELOADED_LOOKUP_SQL = "WITH " + LOOKUP_SQL_CTE.format(table="taxi_zones") + "\nSELECT * FROM lookup"
