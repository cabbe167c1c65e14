"""Lazy frames of the whole trip pipeline over one data folder.

``TripPipeline`` reads the input tables of a folder and exposes each layer as
a DataFrame plan: staged rows, silver, the zone dimension and the fact. Nothing
runs until an action; Catalyst prunes every column a downstream report does
not use, back to the Parquet scan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.plans import gold, silver, staging
from farebox.session import bounded_broadcast, stored
from farebox.sources.bronze import candidate_files
from farebox.sources.lookup import clean_lookup
from farebox.sources.tables import read_table


class TripPipeline:
    def __init__(self, spark: SparkSession, data_dir: str, zones_table: str = "taxi_zones"):
        self.spark = spark
        self.data_dir = data_dir
        self.zones_table = zones_table

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def files(self) -> DataFrame:
        return self.table("landed_files")

    @cached_property
    def yellow_raw(self) -> DataFrame:
        return self.table("yellow_trips")

    @cached_property
    def green_raw(self) -> DataFrame:
        return self.table("green_trips")

    def raw(self, service: str) -> DataFrame:
        return self.yellow_raw if service == "yellow" else self.green_raw

    @cached_property
    def lookup(self) -> DataFrame:
        """The lookup as the reload step stores it (null tokens cleaned)."""
        return clean_lookup(self.table(self.zones_table))

    def staged(self, files: DataFrame | None = None, extra: tuple[tuple[str, str], ...] = ()) -> DataFrame:
        """Staged rows of both feeds; ``files`` restricts them to part of the listing."""
        listing = self.files if files is None else files
        y = staging.stage_raw(self._rows_of("yellow", files), "yellow", listing, extra)
        g = staging.stage_raw(self._rows_of("green", files), "green", listing, extra)
        return y.unionByName(g)

    def _rows_of(self, service: str, files: DataFrame | None) -> DataFrame:
        """One feed's rows of the given files only.

        The first and last path reach the scan as pushed filters, so row groups of other files are skipped; the semi join
        then picks the exact files.
        """
        raw = self.raw(service)
        if files is None:
            return raw
        own = candidate_files(files).filter(F.col("service") == service)
        ends = own.agg(F.min("file_path").alias("first"), F.max("file_path").alias("last")).first()
        if ends["first"] is None:
            return raw.filter(F.lit(False))
        paths = bounded_broadcast(own.select(F.col("file_path").alias("_path")).distinct())
        within = raw.filter(F.col("src_file").between(ends["first"], ends["last"]))
        return within.join(paths, F.col("src_file") == F.col("_path"), "left_semi")

    def silver(self, files: DataFrame | None = None, extra: tuple[tuple[str, str], ...] = (), to_store: bool = False) -> DataFrame:
        staged = self.staged(files, extra)
        return silver.silver_batch(staged, self.lookup, tuple(name for _, name in extra), to_store=to_store)

    @cached_property
    def dim_zone(self) -> DataFrame:
        return gold.build_dim_zone(self.lookup)

    def fact(self, files: DataFrame | None = None, to_store: bool = False) -> DataFrame:
        return gold.build_fact(self.silver(files, to_store=to_store), self.dim_zone)

    def built(self) -> tuple[DataFrame, DataFrame]:
        """Silver and the fact for jobs that read both: silver is computed once, and the fact from it."""
        silver_rows = stored(self.silver(to_store=True), "silver")
        return silver_rows, gold.build_fact(silver_rows, self.dim_zone)

    def register_views(self) -> None:
        """Name the layers as temporary views (staged_trips, silver_trips, dim_zone,
        fct_trips) so they can be queried with ``spark.sql``; nothing is stored."""
        self.staged().createOrReplaceTempView("staged_trips")
        self.silver().createOrReplaceTempView("silver_trips")
        self.dim_zone.createOrReplaceTempView("dim_zone")
        self.fact().createOrReplaceTempView("fct_trips")


def _pipeline_sql_prefix() -> str:
    from farebox.plans.gold import DIM_ZONE_SQL_CTE, FACT_TRIPS_SQL_CTE
    from farebox.plans.silver import SILVER_TRIPS_SQL_CTE
    from farebox.plans.staging import STAGED_TRIPS_SQL_CTE
    from farebox.sources.lookup import LOOKUP_SQL_CTE
    return "WITH " + ",".join([STAGED_TRIPS_SQL_CTE, LOOKUP_SQL_CTE.format(table="taxi_zones"),
                               SILVER_TRIPS_SQL_CTE, DIM_ZONE_SQL_CTE, FACT_TRIPS_SQL_CTE])


# Cross-check SQL (DuckDB dialect): the WITH clause that defines staged, lookup,
# zones, silver, dim_zone and fact over the raw tables. Report SQL appends a
# final SELECT to it.
PIPELINE_SQL_WITH = _pipeline_sql_prefix()
SILVER_TRIPS_SQL = PIPELINE_SQL_WITH + "\nSELECT * FROM silver"
DIM_ZONE_SQL = PIPELINE_SQL_WITH + "\nSELECT * FROM dim_zone"
FACT_TRIPS_SQL = PIPELINE_SQL_WITH + "\nSELECT * FROM fact"
