"""Table schemas and the required-column check.

Vendor files are read with explicit schemas so that a type drift in one file
fails loudly instead of silently changing a column's type.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import types as T

RAW_BARS = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("seq", T.IntegerType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("bar_date", T.StringType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("adj_close", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
])

DOWNLOADS = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("range_start", T.DateType()),
    T.StructField("range_end", T.DateType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("attempts", T.IntegerType()),
    T.StructField("status", T.StringType()),
    T.StructField("error_message", T.StringType()),
])

TICKS = T.StructType([
    T.StructField("trade_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("size", T.LongType()),
    T.StructField("venue", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

INSTRUMENTS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("display_name", T.StringType()),
    T.StructField("asset_class", T.StringType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("tick_size", T.DoubleType()),
    T.StructField("listed_on", T.DateType()),
    T.StructField("delisted_on", T.DateType()),
])

SESSIONS = T.StructType([
    T.StructField("session_id", T.LongType()),
    T.StructField("venue", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("opens_at", T.TimestampType()),
    T.StructField("closes_at", T.TimestampType()),
])

VENDOR_FILES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("date_format", T.StringType()),
    T.StructField("content", T.StringType()),
])

# A clean daily bar: one row per (symbol, ts), with the download it came from.
CLEAN_BARS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
    T.StructField("fetch_id", T.LongType()),
])

TABLE_SCHEMAS = {
    "raw_bars": RAW_BARS,
    "downloads": DOWNLOADS,
    "ticks": TICKS,
    "instruments": INSTRUMENTS,
    "sessions": SESSIONS,
    "vendor_files": VENDOR_FILES,
}

# Columns a vendor bar file must carry before anything else runs.
REQUIRED_BAR_COLUMNS = ("symbol", "bar_date", "open", "high", "low", "close", "volume")
PRICE_COLUMNS = ("open", "high", "low", "close")
BAR_COLUMNS = ("symbol", "ts", "open", "high", "low", "close", "volume")


def require_columns(df: DataFrame | Iterable[str], required: Iterable[str]) -> None:
    """Raise ``ValueError`` naming every required column the input lacks.

    Names compare exactly, case included. Runs no Spark job.
    """
    found = list(df.columns) if isinstance(df, DataFrame) else list(df)
    missing = [c for c in required if c not in found]
    if missing:
        raise ValueError(
            f"Missing required column(s): {', '.join(missing)}. Found: {', '.join(found)}")


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast the schema's columns to its types, keeping extra columns after them."""
    from pyspark.sql import functions as F

    names = [f.name for f in schema.fields]
    typed = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields if f.name in df.columns]
    rest = [F.col(c) for c in df.columns if c not in names]
    return df.select(*typed, *rest)
