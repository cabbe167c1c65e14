"""Surrogate keys for dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def dense_surrogate_key(df: DataFrame, natural_key: str, name: str) -> DataFrame:
    """Add a gap-free key from 1 in ascending natural-key order, nulls last.

    Equal natural keys share one value. The ranking window has no partition, so
    it runs in one task: this is meant for dimensions of lookup size (the zone
    lookup has a few hundred rows), never for fact-sized tables.
    """
    w = Window.orderBy(F.col(natural_key).asc_nulls_last())
    return df.withColumn(name, F.dense_rank().over(w).cast("long"))
