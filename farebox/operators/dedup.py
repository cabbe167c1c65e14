"""Keep the latest version of each key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def dedup_latest(df: DataFrame, key: str, order: Sequence[str], within: Sequence[str] = ()) -> DataFrame:
    """One row per ``key``: the first row when sorted by ``order``, all descending, nulls last.

    A ``row_number`` over the key lets Spark run a group limit on both sides of
    the single shuffle, so repeated keys are cut down before they move. A key
    with many versions is still one group, but groups are bounded by how often a
    trip is re-sent, not by the data size. ``within`` names columns that follow from
    the key: rows that are already dealt by them aren't shuffled again.
    """
    w = Window.partitionBy(*within, key).orderBy(*[F.col(c).desc_nulls_last() for c in order])
    return df.withColumn("_version_rank", F.row_number().over(w)).filter("_version_rank = 1").drop("_version_rank")
