"""Headed CSV files: vendor bar downloads in, and layer tables in and out.

A vendor bar file has a header row naming at least ``Date, Open, High, Low,
Close, Volume`` (``Adj Close`` and ``Symbol`` are optional), one bar per
line, in the order the vendor sent them. Each file's own header says where its
columns stand. ``read_bar_csv`` turns a folder or
glob of such files into rows of the raw bar table, so every cleaning,
indicator and report job runs on them unchanged:

* each file is one download (one per symbol when the file has a ``Symbol``
  column): ``fetch_id`` is a hash of its path and symbol, so files are
  cleaned one by one, never mixed, and the file's modification time stands
  for the request time, so "the latest download of a symbol" is its newest
  file;
* ``seq`` is the line's position in its file (1 = first bar). Spark splits a
  large file across tasks, so the position is computed without putting a
  file in one task: rows are counted per file split, a running sum over that
  small per-split table gives each split's first position, and each row adds
  its place within the split;
* dates stay text and are parsed by the cleaning job's date rule; where a
  ``date_format`` such as ``DD/MM/YYYY`` is given, they are first rewritten as
  ``YYYY-MM-DD``; prices and volume become doubles, unreadable numbers NULL.

``write_table_csv`` and ``read_table_csv`` store and load a clean or feature
table as headed CSV, for tools that read CSV rather than Parquet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barforge.functions.columns import date_text, number
from barforge.session import work_dir

# Header names of a vendor bar file and the raw-table columns they fill.
VENDOR_COLUMNS = {
    "Date": "bar_date",
    "Open": "open",
    "High": "high",
    "Low": "low",
    "Close": "close",
    "Adj Close": "adj_close",
    "Volume": "volume",
}
# Header names a vendor bar file must carry.
REQUIRED_VENDOR_COLUMNS = ("Date", "Open", "High", "Low", "Close", "Volume")
SYMBOL_HEADER = "Symbol"
NUMERIC_COLUMNS = ("open", "high", "low", "close", "adj_close", "volume")


def csv_fields(line: Column) -> Column:
    """The fields of one line as an array of any length; quotes around a field are taken off."""
    found = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(r',("[^"]*+(?:""[^"]*+)*+"|[^,]*+)'), F.lit(1))
    return F.transform(found, lambda f: F.when(
        f.rlike('(?s)^".*"$'), F.replace(F.regexp_replace(f, '^"|"$', ""), F.lit('""'), F.lit('"'))).otherwise(f))


def header_names(line: Column) -> Column:
    """The column names of a header line, without a byte order mark."""
    return csv_fields(F.regexp_replace(line, "^\ufeff", ""))


def missing_names(header: Column) -> Column:
    """The required column names that a header lacks."""
    return F.array_except(F.array(*[F.lit(c) for c in REQUIRED_VENDOR_COLUMNS]), header)


def _file_stem(path: Column) -> Column:
    """File name without folder and extension, URL escapes decoded."""
    name = F.element_at(F.split(path, "/"), -1)
    return F.url_decode(F.regexp_replace(name, r"\.[^.]*$", ""))


def file_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line below its file's header: ``line``, ``seq``, ``header`` (the column names), ``file``, ``changed_at``.

    Lines of one split are read in order and carry increasing ids inside
    their task, so a line's position is the lines of earlier splits of its
    file plus its place within the split. Raises ``ValueError`` naming a file
    that lacks required columns.
    """
    lines = spark.read.text(path).select(
        F.col("value").alias("line"), F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_modification_time").alias("changed_at"),
        F.col("_metadata.file_block_start").alias("split"), F.monotonically_increasing_id().alias("id"))
    splits = lines.groupBy("file", "split").agg(
        F.count(F.lit(1)).alias("n"), F.min("id").alias("first"), F.min_by("line", "id").alias("top"))
    in_file = Window.partitionBy("file").orderBy("split")
    names = header_names(F.first("top").over(in_file))
    # Stored, so that Spark knows its size and can choose the join below by it.
    stored = work_dir(spark, "csv-splits", fresh=True)
    splits.select(
        "file", "split", "first", F.transform(names, lambda name: F.trim(name)).alias("header"),
        F.coalesce(F.sum("n").over(in_file.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
    ).write.mode("overwrite").parquet(stored)
    splits = spark.read.parquet(stored)
    missing = missing_names(F.col("header"))
    bad = splits.where(F.size(missing) > 0).select("file", F.array_join(missing, ", ").alias("missing")).first()
    if bad:
        raise ValueError(f"missing columns in {bad['file']}: {bad['missing']}")
    return (lines.join(splits, ["file", "split"])
            .withColumn("seq", F.col("before") + F.col("id") - F.col("first"))
            .where((F.col("seq") > 0) & (F.trim("line") != "")).drop("split", "id", "first", "before"))


def _vendor_rows(spark: SparkSession, path: str, symbol: str | None, date_format: str | None) -> DataFrame:
    """Raw bar rows plus ``requested_at``, the file's modification time."""
    rows = file_lines(spark, path).withColumn("fields", csv_fields(F.col("line")))

    def field(name: str) -> Column:
        """The text under a header name; NULL where the file has no such column."""
        place = F.array_position("header", name)
        return F.when(place > 0, F.nullif(F.try_element_at("fields", place.cast("int")), F.lit("")))

    if symbol is not None:
        sym = F.lit(symbol)
    else:
        sym = F.when(F.array_contains("header", SYMBOL_HEADER), field(SYMBOL_HEADER)).otherwise(_file_stem(F.col("file")))
    cols = {raw: field(header) for header, raw in VENDOR_COLUMNS.items()}
    day = cols["bar_date"] if date_format is None else date_text(cols["bar_date"], date_format)
    return rows.withColumn("symbol", sym).select(
        F.xxhash64("file", "symbol").alias("fetch_id"), "seq", "symbol", day.alias("bar_date"),
        *[number(cols[c]).alias(c) for c in NUMERIC_COLUMNS],
        F.col("changed_at").alias("requested_at"))


def read_bar_csv(spark: SparkSession, path: str, symbol: str | None = None,
                 date_format: str | None = None) -> DataFrame:
    """Raw bar rows from headed vendor CSV files at ``path`` (a file, folder or glob).

    The symbol is ``symbol`` when given, else the file's ``Symbol`` column,
    else the file name without extension (``GC=F.csv`` holds ``GC=F``).
    Raises ``ValueError`` naming the file and the missing headers when a required
    one is absent; a path that matches no file fails as Spark's reader does.
    Columns: the raw bar table's, with ``seq`` a long.
    """
    return _vendor_rows(spark, path, symbol, date_format).drop("requested_at")


def read_bar_files(spark: SparkSession, path: str, symbol: str | None = None,
                   date_format: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Raw bar rows of the CSV files at ``path`` and a download log for them.

    The log has one ``ok`` row per file and symbol, in the download table's
    schema, with the file's modification time as ``requested_at`` and the
    dates its rows name as the requested range. It is a partial aggregate
    of the rows (one row per file and symbol), so it stays small.
    """
    rows = _vendor_rows(spark, path, symbol, date_format)
    day = F.try_to_date(F.substring(F.trim("bar_date"), 1, 10), "yyyy-MM-dd")
    log = rows.groupBy("fetch_id", "symbol").agg(
        F.min(day).alias("range_start"), F.max(day).alias("range_end"),
        F.max("requested_at").alias("requested_at"))
    downloads = log.select("fetch_id", "symbol", "range_start", "range_end", "requested_at",
                           F.lit(1).alias("attempts"), F.lit("ok").alias("status"),
                           F.lit(None).cast("string").alias("error_message"))
    return rows.drop("requested_at"), downloads


def write_table_csv(df: DataFrame, path: str, sort_by: tuple[str, ...] = ("symbol", "ts")) -> None:
    """Replace the headed CSV table at ``path``, rows sorted by ``sort_by`` within each file.

    Frames from the jobs are already partitioned by symbol, so no exchange is
    added and each file holds whole symbols in time order.
    """
    cols = [c for c in sort_by if c in df.columns]
    out = df.sortWithinPartitions(*cols) if cols else df
    out.write.mode("overwrite").option("header", True).csv(path)


def read_table_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Load a headed CSV table with a known schema (no inference pass), times parsed."""
    return spark.read.schema(schema).option("header", True).csv(path)
