"""Long-to-wide reshaping."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pivot_fill_zero(df: DataFrame, index: str, column: str, values: Sequence,
                    value: str, names: Sequence[str] | None = None) -> DataFrame:
    """One row per ``index``; one column per listed ``values`` entry, missing cells 0.

    The values are passed to ``pivot`` so Spark needs no extra job to discover
    them, and the output always has the same columns.
    """
    wide = df.groupBy(index).pivot(column, list(values)).agg(F.first(value))
    out_names = list(names) if names is not None else [str(v) for v in values]
    wide = wide.select(index, *[F.col(f"`{v}`").alias(n) for v, n in zip(values, out_names)])
    return wide.na.fill(0, subset=out_names)
