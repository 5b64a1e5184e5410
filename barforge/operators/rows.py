"""Per-series row selection: the first or last bars of each symbol.

``row_number`` under a filter ``<= n`` plans as a window group limit, so each
mapper keeps only its top ``n`` rows per symbol before the shuffle. The single
newest row is an aggregate (``max_by``) and needs no sort at all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_rows(df: DataFrame, n: int, keys: Sequence[str] = ("symbol",), time: str = "ts") -> DataFrame:
    """The ``n`` rows with the greatest time per key (all rows when fewer)."""
    w = Window.partitionBy(*keys).orderBy(F.col(time).desc())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")


def earliest_rows(df: DataFrame, n: int, keys: Sequence[str] = ("symbol",), time: str = "ts") -> DataFrame:
    """The ``n`` rows with the smallest time per key (all rows when fewer)."""
    w = Window.partitionBy(*keys).orderBy(F.col(time).asc())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")


def latest_row(df: DataFrame, keys: Sequence[str] = ("symbol",), time: str = "ts") -> DataFrame:
    """Each key's row with the greatest time, all columns unchanged."""
    others = [c for c in df.columns if c not in keys]
    g = df.groupBy(*keys).agg(F.max_by(F.struct(*others), F.col(time)).alias("_row"))
    return g.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others])
