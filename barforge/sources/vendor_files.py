"""Vendor CSV files that are kept whole in a table, one row per file.

``file_bars`` reads each file by its own header and its own date format, all in one
plan. What it returns has the columns of raw bars, with the file in place of
the download, so the cleaning rules apply to it unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barforge.functions.columns import date_text, number
from barforge.sources.csv_files import REQUIRED_VENDOR_COLUMNS, VENDOR_COLUMNS, csv_fields, header_names, missing_names


def _with_header(files: DataFrame) -> DataFrame:
    """Each file with its lines and the column names of the first one."""
    lines = files.withColumn("lines", F.split(F.coalesce("content", F.lit("")), "\r?\n"))
    return lines.withColumn("header", header_names(F.col("lines")[0]))


def rejected_files(files: DataFrame) -> DataFrame:
    """``file_id``, ``symbol`` and ``missing``, the names that the header lacks, for files that cannot be used."""
    missing = missing_names(F.col("header"))
    return _with_header(files).select("file_id", "symbol", missing.alias("missing")).where(F.size("missing") > 0)


def file_bars(files: DataFrame) -> DataFrame:
    """The lines of all usable files as raw bars: ``fetch_id`` is the file and ``seq`` the line, the header being 0.

    ``files`` has ``file_id``, ``symbol``, ``date_format`` and ``content``. Columns are found by
    name. ``bar_date`` is ``YYYY-MM-DD`` whatever the file's format, NULL where the date does
    not fit it; cells that hold no number are NULL.
    """
    usable = _with_header(files).where(F.size(missing_names(F.col("header"))) == 0)
    places = [F.array_position("header", name).cast("int").alias(f"at_{name}") for name in REQUIRED_VENDOR_COLUMNS]
    lines = usable.select("file_id", "symbol", "date_format", *places, F.posexplode("lines").alias("seq", "line"))
    fields = lines.where(F.col("seq") > 0).withColumn("fields", csv_fields(F.col("line")))

    def cell(name: str):
        return F.try_element_at("fields", F.col(f"at_{name}"))

    values = [number(cell(name)).alias(VENDOR_COLUMNS[name]) for name in REQUIRED_VENDOR_COLUMNS if name != "Date"]
    return fields.select(F.col("file_id").alias("fetch_id"), "seq", "symbol",
                         date_text(cell("Date"), F.col("date_format")).alias("bar_date"), *values)
